"""License scan: ordered signature rules over the words of a text.

A licence is known by its full names, by its SPDX ids and other short forms,
and by sentences that only its own text has.  Names and short forms meet the
same phrasings, from a machine-readable tag to a bare mention; a short form that
is an ordinary word or name, such as MIT, counts only where the phrasing speaks
of a licence.  A rule runs only on texts that hold its keyword.  Where
detections overlap, one that lies inside another is dropped, and of two with
the same extent the phrasing that comes first wins.  Everything runs on
built-in functions, inside each row.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.expressions import ascii_lower, let

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, keyword, and name as a pattern over lower-case words.
FAMILIES = [
    ("afl-3.0", "academic", "academic free license"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license"),
    ("apache-1.1", "apache", "apache(?: software)? license(?: version)? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)? license"),
    ("apsl-2.0", "apple", "apple public source license"),
    ("artistic-2.0", "artistic", "(?:perl )?artistic license"),
    ("blueoak-1.0.0", "oak", "blue oak model license"),
    ("bsd", "bsd", "bsd(?: style)? license"),
    ("bsd-2-clause", "bsd", "(?:(?:2|two) clause bsd|simplified bsd)(?: license)?"),
    ("bsd-2-clause", "freebsd", "freebsd license"),
    ("bsd-3-clause", "bsd", "(?:(?:3|three) clause bsd|new bsd|modified bsd|revised bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:(?:4|four) clause bsd|original bsd|old bsd)(?: license)?"),
    ("bsl-1.0", "boost", "boost software license"),
    ("busl-1.1", "business", "business source license"),
    ("cc-by", "creative commons", "creative commons attribution(?: international)?(?: public)?(?: license)?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: public)?(?: license)?"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: public)?(?: license)?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike(?: public)?(?: license)?"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: public)?(?: license)?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: public)?(?: license)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cddl-1.0", "distribution", "common development and distribution license"),
    ("cecill-2.1", "cecill", "cecill(?: free software)? license"),
    ("cpal-1.0", "attribution", "common public attribution license"),
    ("cpl-1.0", "common", "common public license"),
    ("ecl-2.0", "educational", "educational community license"),
    ("elastic-2.0", "elastic", "elastic license"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version| v)? (?:v ?)?1 0"),
    ("epl-2.0", "eclipse", "eclipse public license"),
    ("eupl-1.2", "european", "european union public licen[cs]e"),
    ("gfdl-1.3", "documentation", "(?:gnu )?free documentation license"),
    ("gpl", "general", "(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", "(?:gnu )?gpl(?:v[123])?(?: license)?"),
    ("ipl-1.0", "ibm", "ibm public license"),
    ("isc", "isc", "isc licen[cs]e"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?:v[23])?(?: license)?"),
    ("lppl-1.3c", "latex", "latex project public license"),
    ("mit", "mit", "(?:the )?mit licen[cs]e"),
    ("mit-0", "mit", "mit no attribution(?: license)?"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? (?:v ?)?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("mulanpsl-2.0", "mulan", "mulan permissive software license"),
    ("ncsa", "illinois", "(?:university of )?illinois(?: ncsa)? open source license"),
    ("odbl-1.0", "database", "open (?:data commons )?(?:open )?database license"),
    ("ofl-1.1", "font", "(?:sil )?open font license"),
    ("openssl", "openssl", "openssl license"),
    ("osl-3.0", "software", "open software license"),
    ("php-3.01", "php", "php license"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("psf-2.0", "python", "python(?: software foundation)? license"),
    ("sspl-1.0", "server", "server side public license"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal", "universal permissive license"),
    ("vim", "vim", "vim license"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", "zope public license"),
]
#: Label and short form, which is its own keyword, of those that mean nothing but the licence.
SHORT_FORMS = [
    ("0bsd", "0bsd"),
    ("afl-3.0", "afl 3 0"),
    ("agpl-3.0", "agpl"),
    ("agpl-3.0", "agplv3"),
    ("apache-1.1", "apache 1 1"),
    ("apache-2.0", "apache 2 0"),
    ("apache-2.0", "apache2 0"),
    ("apsl-2.0", "apsl 2 0"),
    ("artistic-1.0", "artistic 1 0"),
    ("artistic-2.0", "artistic 2 0"),
    ("blueoak-1.0.0", "blueoak 1 0 0"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-4-clause", "bsd 4 clause"),
    ("bsl-1.0", "bsl 1 0"),
    ("busl-1.1", "busl 1 1"),
    ("cc-by", "cc by"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc-nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cddl-1.0", "cddl 1 0"),
    ("cddl-1.1", "cddl 1 1"),
    ("cecill-2.1", "cecill 2 1"),
    ("cpal-1.0", "cpal 1 0"),
    ("cpl-1.0", "cpl 1 0"),
    ("ecl-2.0", "ecl 2 0"),
    ("elastic-2.0", "elastic 2 0"),
    ("epl-1.0", "epl 1 0"),
    ("epl-2.0", "epl 2 0"),
    ("eupl-1.1", "eupl 1 1"),
    ("eupl-1.2", "eupl 1 2"),
    ("gfdl-1.2", "gfdl 1 2"),
    ("gfdl-1.3", "gfdl 1 3"),
    ("ipl-1.0", "ipl 1 0"),
    ("lppl-1.3c", "lppl 1 3c"),
    ("mpl-1.1", "mpl 1 1"),
    ("mpl-2.0", "mpl 2 0"),
    ("mulanpsl-2.0", "mulanpsl 2 0"),
    ("odbl-1.0", "odbl 1 0"),
    ("ofl-1.1", "ofl 1 1"),
    ("osl-3.0", "osl 3 0"),
    ("php-3.01", "php 3 01"),
    ("psf-2.0", "psf 2 0"),
    ("psf-2.0", "python 2 0"),
    ("sspl-1.0", "sspl 1 0"),
    ("upl-1.0", "upl 1 0"),
    ("zpl-2.1", "zpl 2 1"),
]
#: Label and short form of those that also mean something else.
WORDS = [
    ("apache-2.0", "apache"),
    ("bsd", "bsd"),
    ("isc", "isc"),
    ("mit", "mit"),
    ("mit-0", "mit 0"),
    ("mpl-2.0", "mpl"),
    ("ms-pl", "ms pl"),
    ("ms-rl", "ms rl"),
    ("ncsa", "ncsa"),
    ("ofl-1.1", "ofl"),
    ("openssl", "openssl"),
    ("postgresql", "postgresql"),
    ("vim", "vim"),
    ("zlib", "zlib"),
]
_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
_BSD = "redistribution and use in source and binary forms"
_GAP = "(?: [^ ]++){{{},{}}}?"
#: Label, keyword and sentence of a licence's own text.  Of sentences with the same extent the first wins.
SENTENCES = [
    ("openssl", "in source and binary forms", f"{_BSD}{_GAP.format(40, 300)} this product includes software developed by the openssl project"),
    ("bsd-4-clause", "in source and binary forms", f"{_BSD}{_GAP.format(20, 120)} all advertising materials mentioning features{_GAP.format(10, 80)} endorse or promote products"),
    ("bsd-3-clause", "in source and binary forms", f"{_BSD}{_GAP.format(20, 160)} endorse or promote products"),
    ("bsd-2-clause", "in source and binary forms", f"{_BSD}{_GAP.format(20, 90)} materials provided with the distribution this software is provided"),
    ("bsd", "in source and binary forms", f"{_BSD} with or without modification are permitted"),
    ("mit-0", "hereby granted", f"{_GRANT}{_GAP.format(20, 60)} furnished to do so the software is provided as is"),
    ("ncsa", "hereby granted", f"{_GRANT}{_GAP.format(20, 60)} subject to the following conditions redistributions of source code"),
    ("upl-1.0", "hereby granted", f"{_GRANT} associated documentation and or data"),
    ("mit", "hereby granted", _GRANT),
    ("mit", "this permission notice shall", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("bsl-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("0bsd", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("apache-2.0", "contributor hereby grants", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("psf-2.0", "psf hereby grants", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("busl-1.1", "licensor hereby grants", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("mpl-2.0", "covered software", "covered software is provided under this license on an as is basis"),
    ("gpl", "absolutely no warranty", "comes with absolutely no warranty"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck", "do what the fuck you want to"),
    ("zlib", "plainly marked", "altered source versions must be plainly marked as such"),
    ("beerware", "retain this notice you", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("cc0-1.0", "dedicated the work", "has dedicated the work to the public domain"),
    ("elastic-2.0", "hosted or managed service", "you may not provide the software to third parties as a hosted or managed service"),
]
#: Phrasings from the surest to the weakest, with the score of a detection.
PHRASINGS = [
    ("spdx license identifier {name}", 1.0),
    ("(?<= spdx license identifier [a-z0-9 ]{1,30} (?:or|and)) {name}", 1.0),
    ("(?:re)?(?:licensed|released|distributed|published|available|provided|covered)(?: to you)? (?:under|by) (?:the |an? )?(?:terms of )?(?:the )?{name}", 1.0),
    ("(?:redistribute|modify|use) (?:it|this \\w+|them) under (?:the )?terms of (?:the )?{name}", 0.95),
    ("(?:subject to|governed by) (?:the )?(?:terms of )?(?:the )?{name}", 0.9),
    ("(?:a copy of|see|read) (?:the )?{name}", 0.8),
    ("{name}", 0.6),
]
#: Phrasings that make one of ``WORDS`` a licence.
WORD_PHRASINGS = [
    *PHRASINGS[:2],
    ("(?:licensed|released|distributed|published|available|provided|covered)(?: to you)? under (?:the |an? )?(?:terms of )?(?:the )?{name}", 1.0),
    ("license(?: is| type)? {name}", 0.8),
    ("{name}(?: style)? license", 0.6),
]
_VERSION = "(?:(?: version| v)? ?v?[1-9][0-9]*(?: [0-9]+)?(?: or (?:any )?later(?: version)?)?)?"
#: Every rule needs one of these; a word of ``WORDS`` without any of them needs ``_UNDER``.
_SIGNS = ["licen", "gpl", " cc0 ", " cc by ", "wtfpl", "creative commons", " bsd ", " no attribution ", " 0bsd ", " 1 0 ", " 1 1 ", " 1 2 ", " 1 3", " 2 0 ", " 2 1 ", " 3 0", "apache2 0 ", *dict.fromkeys(keyword for _, keyword, _ in SENTENCES)]
_UNDER = " under (?:the |an? )?(?:terms of )?(?:the )?(?:" + "|".join(word for _, word in WORDS) + ")(?= )"
_RULE = "array<struct<keyword:string,pattern:string,label:string,rank:int,score:double>>"
_SPAN = "array<struct<start:int,end:int,rank:int,label:string,score:double>>"
_PHRASE = " (?:" + "|".join(PHRASES) + ")(?= )"


def rules() -> list[dict]:
    """All rules in order: sentences of licence texts, then phrasings from the surest to the weakest."""
    spelt = lambda pattern: pattern.replace("license", "licen[cs]ed?")
    rule = lambda keyword, pattern, label, rank, score: {"keyword": f" {keyword}", "pattern": f"{pattern}(?= )", "label": label, "rank": rank, "score": score}
    found = [rule(keyword, f" (?:{sentence})", label, rank, 0.95) for rank, (label, keyword, sentence) in enumerate(SENTENCES)]
    names = [*FAMILIES, *((label, form, form) for label, form in SHORT_FORMS)]
    words = [(label, word, word) for label, word in WORDS]
    for phrasings, known in ((PHRASINGS, names), (WORD_PHRASINGS, words)):
        for rank, (phrasing, score) in enumerate(phrasings, len(SENTENCES)):
            start = "" if phrasing.startswith("(?<=") else " "
            found += [rule(keyword, start + spelt(phrasing.replace("{name}", f"(?:{name})")) + _VERSION, label, rank, score) for label, keyword, name in known]
    return found


def _spans(words: Column, rule: Column) -> Column:
    """Every match of a rule as ``(start, -end, rank, label, score)``."""

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(F.coalesce(piece["match"], F.lit("")))
        span = F.struct(start.alias("start"), (-end).alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["score"].alias("score"))
        found = F.when(piece["match"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span)))
        return F.struct(end.alias("at"), found.alias("found"))

    pieces = F.arrays_zip(F.split(words, rule["pattern"]).alias("before"), F.regexp_extract_all(words, rule["pattern"], F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), _SPAN).alias("found"))
    return F.aggregate(pieces, start, add, lambda state: state["found"])


def detect(words: Column) -> Column:
    """``(labels, score)`` of the detections left in a text given as lower-case words between single spaces."""
    known = F.from_json(F.lit(json.dumps(rules())), _RULE)
    spans = F.flatten(F.transform(F.filter(known, lambda r: F.contains(words, r["keyword"])), lambda r: _spans(words, r)))

    def sweep(state: Column, s: Column) -> Column:
        """Spans come by start, the longest first: one that ends within an earlier one lies inside it."""
        outside = -s["end"] > state["end"]
        return F.struct(
            F.greatest(state["end"], -s["end"]).alias("end"),
            F.when(outside, F.array_union(state["labels"], F.array(s["label"]))).otherwise(state["labels"]).alias("labels"),
            F.when(outside, F.greatest(state["score"], s["score"])).otherwise(state["score"]).alias("score"),
        )

    start = F.struct(F.lit(-1).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    return F.aggregate(F.sort_array(spans), start, sweep)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its licences.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  ``n_base`` counts the places of the fixed phrases,
    ``first_word`` and ``last_word`` are the smallest and largest word position
    where one starts, and ``base_labels`` names them.  ``labels`` adds those of
    the rules; ``score`` is the surest detection's, 0 without any.  A null text
    counts as empty.
    """
    cleaned = F.trim(F.regexp_replace(ascii_lower(F.coalesce(text_column, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    spaces = lambda text: F.length(text) - F.length(F.translate(text, " ", ""))
    none = F.array().cast("array<string>")

    def result(words: Column) -> Column:
        licensed = reduce(or_, [F.contains(words, F.lit(sign)) for sign in _SIGNS]) | F.contains(words, F.lit(" under ")) & words.rlike(_UNDER)
        phrase = F.contains(words, F.lit("license")) & words.rlike(_PHRASE)
        base = F.array_sort(F.filter(F.array(*[F.when(F.contains(words, F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()]), lambda x: x.isNotNull()))
        found = F.when(licensed, detect(words)).otherwise(F.struct(F.lit(-1).alias("end"), none.alias("labels"), F.lit(0.0).alias("score")))
        return F.struct(
            F.when(words == "  ", 0).otherwise(spaces(words) - 1).cast("long").alias("n_words"),
            F.when(phrase, F.regexp_count(words, F.lit(_PHRASE))).otherwise(0).cast("long").alias("n_base"),
            F.when(phrase, spaces(F.get(F.split(words, _PHRASE, 2), F.lit(0)))).cast("long").alias("first_word"),
            F.when(phrase, spaces(F.regexp_extract(words, "(?s)^(.*)" + _PHRASE, 1))).cast("long").alias("last_word"),
            F.when(phrase, base).otherwise(none).alias("base"),
            found.alias("found"),
        )

    scanned = docs.select(F.col(id_column), let(F.concat(F.lit(" "), cleaned, F.lit(" ")), result).alias("r"))
    return scanned.select(
        id_column,
        "r.n_words",
        "r.n_base",
        "r.first_word",
        "r.last_word",
        F.array_join("r.base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("r.base", "r.found.labels")), ",").alias("labels"),
        F.greatest("r.found.score", F.when(F.col("r.n_base") > 0, 0.6).otherwise(0.0)).alias("score"),
    )
