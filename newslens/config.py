"""Constants shared by the jobs.

Values that must match the portal's markup and the newsroom conventions are
kept here, together, so that a deployment can override them in one place.
"""

# Headline words: maximal runs of Unicode letters, decimal digits, underscore
# or apostrophe (lower-cased after matching).
WORD_PATTERN = r"[\p{L}\p{Nd}_']+"

# Title cleaning: every character other than a-z, the pipe and Hangul
# syllables (U+AC00..U+D7A3) becomes one space.  Applied after lower-casing.
CLEAN_PATTERN = "[^a-z|가-힣]"

# Whitespace as Python's str.split() sees it: Unicode separators plus the
# ASCII and C1 control characters that str.isspace() accepts.
SPACE_PATTERN = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+"

# Notice the portal shows in place of a comment hidden by its moderation bot.
MODERATION_NOTICE = "클린봇이 부적절한 표현을 감지한 댓글입니다."

# Display date used when a listing card has none ("no date information").
NO_DATE = "날짜 정보 없음"

# Marker that ends the number on a comment badge, as in "1,234댓글+".
BADGE_SUFFIX = "댓글"

# Site root prefixed to relative article links.
BASE_URL = "https://news.portal.test"

# Listing page markup: card, title link, comment badge and display date.
CARD_CLASS = "sa_text"
TITLE_LINK_CLASSES = ("sa_text_title", "_NLOG_IMPRESSION")
BADGE_CLASSES = ("sa_text_cmt", "_COMMENT_COUNT_LIST")
DATE_CLASS = "sa_text_datetime"

# Comment thread markup: comment text span and like counter.
COMMENT_TEXT_CLASS = "u_cbox_contents"
LIKES_CLASS = "u_cbox_cnt_recomm"

# Comment-count threshold of a "hot" article, and of a collected article.
HOT_MIN_COMMENTS = 300
COLLECT_MIN_COMMENTS = 9

# Sentiment labels: negative, positive, neutral, and the two sentinels.
LABEL_NEGATIVE = "0"
LABEL_POSITIVE = "1"
LABEL_NEUTRAL = "2"
VALID_LABELS = (LABEL_NEGATIVE, LABEL_POSITIVE, LABEL_NEUTRAL)
LABEL_INVALID = "Invalid Response"
LABEL_ERROR = "Error"

# Emotion tag given without a model call to an empty comment ("neutral").
EMOTION_NEUTRAL = "중립"

# Press office of an article: article_id = office * 10^10 + serial.
OFFICE_DIVISOR = 10**10
