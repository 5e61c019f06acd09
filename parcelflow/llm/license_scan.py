"""Find licence statements in texts with ordered signature rules.

Texts are normalised to lower-case words with single spaces. Each rule is a
regular expression with a priority; it runs only on texts that hold its keyword.
Where detections overlap, one that lies inside another of higher or equal
priority is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import textbytes as tb
from parcelflow.llm.tables import read_table

#: label | keyword that a text must hold | name as a pattern over normalised words | SPDX id in normalised words
FAMILIES = """
mit | mit | mit (?:expat )?licen[sc]e | mit
apache | apache | apache (?:software )?licen[sc]e(?: version)?(?: 2 0)? | apache 2 0
gpl | general | (?:gnu )?general public licen[sc]e(?: version)?(?: [123])? | gpl [23] 0(?: only| or later)?
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e(?: version)?(?: [23])? | lgpl [23] [01](?: only| or later)?
agpl | affero | (?:gnu )?affero general public licen[sc]e(?: version)?(?: 3)? | agpl 3 0(?: only| or later)?
gfdl | documentation | (?:gnu )?free documentation licen[sc]e | gfdl 1 [123]
bsd-2-clause | bsd | (?:simplified|2 clause|two clause) bsd licen[sc]e | bsd 2 clause
bsd-3-clause | bsd | (?:modified|new|revised|3 clause|three clause) bsd licen[sc]e | bsd 3 clause
bsd | bsd | bsd(?: style)? licen[sc]e | 0bsd
mpl | mozilla | mozilla public licen[sc]e(?: version)?(?: [12] [01])? | mpl [12] [01]
epl | eclipse | eclipse public licen[sc]e(?: version)?(?: [12] 0)? | epl [12] 0
cddl | common | common development and distribution licen[sc]e | cddl 1 [01]
cpl | common | common public licen[sc]e | cpl 1 0
cc-by | commons | creative commons attribution(?: [234] [05])?(?: international)? licen[sc]e | cc by [234] [05]
cc-by-sa | commons | creative commons attribution share ?alike(?: [234] [05])?(?: international)? licen[sc]e | cc by sa [234] [05]
cc-by-nc | commons | creative commons attribution non ?commercial(?: [234] [05])?(?: international)? licen[sc]e | cc by nc [234] [05]
cc-by-nd | commons | creative commons attribution no ?deriv(?:s|atives)(?: [234] [05])?(?: international)? licen[sc]e | cc by nd [234] [05]
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?(?: licen[sc]e)? | cc0 1 0
isc | isc | isc licen[sc]e | isc
zlib | zlib | zlib(?: libpng)? licen[sc]e | zlib
boost | boost | boost software licen[sc]e(?: version)?(?: 1 0)? | bsl 1 0
artistic | artistic | artistic licen[sc]e(?: [12] 0)? | artistic [12] 0
unlicense | unlicense | (?:the )?unlicense | unlicense
wtfpl | want | do what the fuck you want to public licen[sc]e | wtfpl
eupl | european | european union public licen[sc]e | eupl 1 [12]
python | python | python software foundation licen[sc]e | psf 2 0
php | php | php licen[sc]e | php 3 01
postgresql | postgresql | postgresql licen[sc]e | postgresql
openssl | openssl | openssl licen[sc]e | openssl
ofl | sil | sil open font licen[sc]e | ofl 1 1
ms-pl | microsoft | microsoft public licen[sc]e | ms pl
ms-rl | microsoft | microsoft reciprocal licen[sc]e | ms rl
odbl | database | open (?:data commons )?(?:open )?database licen[sc]e | odbl 1 0
osl | open | open software licen[sc]e | osl 3 0
afl | academic | academic free licen[sc]e | afl 3 0
sspl | server | server side public licen[sc]e | sspl 1 0
bsl | business | business source licen[sc]e | busl 1 1
elastic | elastic | elastic licen[sc]e | elastic 2 0
qpl | public | q public licen[sc]e | qpl 1 0
ruby | ruby | ruby licen[sc]e | ruby
""".strip()

#: statement around a licence's name {name} or SPDX id {id} | priority | confidence
FORMS = """
spdx licen[sc]e identifier {id} | 5 | 1.0
(?:is |are )?(?:dual )?licen[sc]ed under (?:the )?(?:terms of the )?{name} | 4 | 0.95
(?:released|distributed|published|available|provided) under (?:the )?(?:terms of the )?{name} | 4 | 0.95
subject to (?:the )?(?:terms of the )?{name} | 4 | 0.9
(?:see|read|under|copy of) the {name} | 3 | 0.85
{name} | 2 | 0.8
""".strip()

#: Statements that name no licence: label | keyword | pattern | priority | confidence
GENERAL = """
all-rights-reserved | reserved | all rights reserved | 1 | 0.5
public-domain | domain | (?:released|placed|dedicated|is) (?:in|into|to) the public domain | 1 | 0.7
permissive-notice | permission | permission is hereby granted free of charge to any person | 1 | 0.7
warranty-disclaimer | warranty | provided as is without warrant(?:y|ies) of any kind | 1 | 0.5
redistribution | redistribution | redistribution and use in source and binary forms | 1 | 0.7
copyright | copyright | copyright (?:c )?(?:19|20)[0-9][0-9] | 0 | 0.3
""".strip()

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    confidence: float


def signature_rules() -> list[Rule]:
    """Every licence in every form of statement, then the general statements."""
    fields = lambda table: [[x.strip() for x in line.split(" | ")] for line in table.splitlines()]
    whole = lambda pattern: re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())
    rules = [
        Rule(label, keyword.encode() if "{name}" in form else b"spdx", whole(form.format(name=name, id=spdx)), int(priority), float(sure))
        for label, keyword, name, spdx in fields(FAMILIES) for form, priority, sure in fields(FORMS)
    ]
    return rules + [Rule(label, keyword.encode(), whole(pattern), int(priority), float(sure)) for label, keyword, pattern, priority, sure in fields(GENERAL)]


def detections(text: bytes, rules: dict[bytes, list[Rule]], keywords: re.Pattern) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of what remains after overlaps are resolved, in order.

    In order of their starts, longest first, a detection lies inside an earlier
    one if that ends no sooner; one furthest end for each priority is enough to tell.
    """
    found = [(m.start(), m.end(), rule) for key in sorted(set(keywords.findall(text))) for rule in rules[key] for m in rule.pattern.finditer(text)]
    kept: list[tuple[int, int, Rule]] = []
    furthest: dict[int, int] = {}
    for start, end, rule in sorted(found, key=lambda x: (x[0], -x[1], -x[2].priority, x[2].label)):
        if all(reach < end for priority, reach in furthest.items() if priority >= rule.priority):
            kept.append((start, end, rule))
        furthest[rule.priority] = max(end, furthest.get(rule.priority, 0))
    return sorted(kept, key=lambda x: x[:2])


def scan_licenses(documents: DataFrame, base: dict[str, str] = BASE) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans) of every document.

    ``base`` maps phrases to labels; all places where a phrase's words stand
    together count, whatever the rules make of them. ``spans`` lists the rules'
    detections as label, first word and number of words. Null texts count as
    empty; without a finding the labels are empty and the score is 0.
    """
    phrases = re.compile("|".join(rf"(?<![^ ])(?:{re.escape(p)})(?![^ ])" for p in base).encode()) if base else re.compile(rb"(?!)")
    labels = {p.encode(): label for p, label in base.items()}
    by_keyword: dict[bytes, list[Rule]] = {}
    for rule in signature_rules():
        by_keyword.setdefault(rule.keyword, []).append(rule)
    keywords = re.compile(rb"(?<![^ ])(?:" + b"|".join(sorted(map(re.escape, by_keyword))) + rb")(?![^ ])")
    anchors = [b"licen", b"copyright", b"reserved", b"domain", b"permission", b"warrant", b"redistribution", b"cc0", *(p.encode().split()[0] for p in base if "licen" not in p)]
    word = re.compile(rb"[a-z0-9\x80-\xff]+")

    def scan(part: pa.RecordBatch, texts: tb.Texts) -> pa.RecordBatch:
        lower = texts.lower()
        n_words = tb.split_words(lower, tb.NOT_ALNUM).counts
        data, gated = lower.data.tobytes(), set()
        for anchor in anchors:
            at = data.find(anchor)
            while at >= 0:
                doc = int(np.searchsorted(lower.offsets, at, "right")) - 1
                gated.add(doc)
                at = data.find(anchor, int(lower.offsets[doc + 1]))
        rows = [(0, None, None, "", "", 0.0, [])] * len(texts)
        for doc in gated:
            text = b" ".join(word.findall(data, int(lower.offsets[doc]), int(lower.offsets[doc + 1])))
            spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
            index = lambda at: int(np.searchsorted(spaces, at))
            places = list(phrases.finditer(text))
            own = {labels[m.group()] for m in places}
            found = detections(text, by_keyword, keywords)
            spans = [{"label": r.label, "first_word": index(a), "n_words": index(b) - index(a) + 1} for a, b, r in found]
            score = max([r.confidence for *_, r in found] + [0.8] * bool(places), default=0.0)
            rows[doc] = (len(places), index(places[0].start()) if places else None, index(places[-1].start()) if places else None,
                         ",".join(sorted(own)), ",".join(sorted(own | {r.label for *_, r in found})), score, spans)
        span = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), span)
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(n_words, pa.int64()), *columns], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tb.table_map(scan), "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double,"
        " spans array<struct<label: string, first_word: long, n_words: long>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every text of the table ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
