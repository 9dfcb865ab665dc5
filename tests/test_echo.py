"""Mentions of headline keywords in comments, counted one by one."""

import re

import pytest

from newslens.plans import comments, titles


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keyword_echo_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    having = {}
    for r in titles.tokenize_titles(spark, base).collect():
        for token in r.title_tokens:
            having.setdefault(token, set()).add(r.article_id)
    texts = {(r.article_id, r.comment_text) for r in comments.flatten_comments(spark, base).collect()}
    cleaned = [(i, re.sub("[^a-z|가-힣]", " ", t.lower())) for i, t in texts]
    want = set()
    for keyword, articles in having.items():
        found = [i in articles for i, t in cleaned if keyword in t]
        want.add((keyword, len(articles), sum(found), len(found) - sum(found)))
    assert set(map(tuple, titles.headline_keyword_echo(spark, base).collect())) == want
