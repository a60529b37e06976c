"""Personal data, languages, licences and the pipeline."""

import random
import re
import textwrap

import corpus_pipeline
from laketrail.llm.language_id import identify_languages, train
from laketrail.llm.licences import APACHE_HEADER, GNU_HEADER, TEXTS, notices, scan_licences
from laketrail.llm.pii import find_personal_data, personal_data, plain_spans, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"][::-1]
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
        "card": 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_plain_spans_follow_the_patterns(documents):
    draw = random.Random(2)
    texts = ["".join(draw.choices("0123456789012345  .--+()@ab..@1%", k=draw.randint(5, 50))) for _ in range(30_000)]
    texts += [r.text for r in documents.select("text").collect()]
    for text in texts:
        assert plain_spans(text) == [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_disguises_are_found_where_they_stand():
    """Invented addresses and numbers."""
    cases = {
        "john dot doe at example dot com": "EMAIL",
        "john [at] example [dot] com": "EMAIL",
        "jоhn@exаmple.com": "EMAIL",
        "plus four nine one seven two three four five six seven": "PHONE",
        "192[.]168[.]1[.]20": "IP",
        "４１１１ １１１１ １１１１ １１１１": "CARD",
    }
    for disguised, kind in cases.items():
        assert redact(f"(Über) {disguised}, bitte") == f"(Über) [{kind}], bitte"
    for clean in ("We met at noon. The dot was red", "five or six of the seven", "é à ß Привет", None, ""):
        assert find_personal_data(clean) == ([], []) and redact(clean) == clean


def test_spelled_numbers_of_any_grouping_are_found():
    """Invented addresses and numbers."""
    cases = {
        "one nine two dot one six eight dot one dot two zero": "IP",
        "one nine two point 168 point one point two zero": "IP",
        "plus one (five five five) one two three four five six seven": "PHONE",
        "plus 49 one seven two, 345 67 eight nine": "PHONE",
        "four one one one, one one one one, 1111, one one one one": "CARD",
        "4111 one one one one 1111 1111": "CARD",
    }
    for disguised, kind in cases.items():
        assert redact(f"(Über) {disguised}, bitte") == f"(Über) [{kind}], bitte"


def test_addresses_and_numbers_in_four_languages():
    """Invented addresses and numbers."""
    cases = {
        "john at example.com": "EMAIL",
        "john.doe42 @ example.org": "EMAIL",
        "write to anna at example dot com": "EMAIL",
        "jean point dupont arobase exemple point fr": "EMAIL",
        "maria arroba ejemplo punto es": "EMAIL",
        "max punkt muster at beispiel punkt de": "EMAIL",
        "plus vier neun eins sieben zwei drei vier fünf sechs sieben": "PHONE",
        "plus trois trois un deux trois quatre cinq six sept huit": "PHONE",
        "más tres cuatro seis uno dos tres cuatro cinco seis siete": "PHONE",
        "eins neun zwei Punkt eins sechs acht Punkt eins Punkt zwei": "IP",
        "192 dot 168 dot 1 dot 20": "IP",
    }
    for disguised, kind in cases.items():
        assert redact(f"({disguised})").endswith(f"[{kind}])"), disguised


def test_ordinary_sentences_stay_as_they_are():
    sentences = """We all looked at the dot on the map.
    Buy 3 apples @ 2.50 each.
    five. 3. 2. 1. go
    Look at example.com for more, or visit us at shop.example.com today.
    The score was two, three, four, five, six, seven, eight, nine at the end.
    We met at noon (at home) and counted one, two, three, four, five.
    plus one, two, three, four, five, six, seven, eight, nine, ten
    On a vu un, deux, trois, quatre, cinq, six, sept, huit, neuf canards au point de vue.
    Wir zählten eins, zwei, drei, vier, fünf, sechs, sieben, acht, neun; Punkt.
    Había uno, dos, tres, cuatro, cinco, seis, siete, ocho, nueve patos. Punto.
    La dot de la mariée est à Paris, un point c'est tout.
    Rooms 12, 14, 15, one, 17/18/19, 20, 21 and 22 are free at 10.30."""
    for sentence in sentences.split("\n"):
        assert redact(sentence) == sentence
    draw = random.Random(9)
    for _ in range(2_000):
        years = [str(draw.randint(1900, 2030)) for _ in range(4)]
        years.insert(draw.randrange(5), draw.choice(["one", "deux", "drei", "cuatro"]))
        listed = ", ".join(years)
        assert redact(listed) == listed


def test_every_bracketed_sign_is_undone():
    """Invented addresses."""
    for at in ("[at]", "[ at ]", "{ at }", "< at >", "( @ )", " [ AT ] "):
        assert redact(f"to jane{at}example.com") == "to [EMAIL]"
    for dot in ("[.]", "[ . ]", "{ dot }", "< . >", " ( Dot ) "):
        assert redact(f"to jane@example{dot}com") == "to [EMAIL]"


def test_personal_data_of_odd_rows(odd_documents, no_documents):
    assert personal_data(odd_documents).count() == odd_documents.count()
    assert personal_data(no_documents).count() == 0


def test_languages(documents, odd_documents, no_documents):
    found = {r.doc_id: r for r in identify_languages(documents).collect()}
    held = [(r.lang, found[r.doc_id].lang_pred) for r in documents.collect() if r.lang and found[r.doc_id].held_out]
    assert len(held) > 100 and sum(a == b for a, b in held) >= 0.97 * len(held)
    odd = identify_languages(odd_documents).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in odd if r.doc_id in (4, 5, 6, 11)} == {"und"}
    assert identify_languages(no_documents).count() == 0


def test_copies_neither_hide_nor_fill_a_language(spark):
    texts = {"en": ["the cat sat on the mat", "a dog looked at the cat"], "de": ["der Hund schläft unter dem Tisch", "die Katze liegt im Haus"]}
    rows = [(t, lang) for lang, own in texts.items() for t in own] * 2000 + [("1 2 3", "fr")]
    model = train(spark.createDataFrame(rows, "text string, lang string"), per_language=2)
    assert model.languages == ["de", "en"]
    assert model.predict(["the dog sat", "der Hund liegt"])[0] == ["en", "de"]
    assert train(spark.createDataFrame([("1 2 3", "fr")], "text string, lang string")).languages == []


def test_licences(spark, odd_documents, no_documents):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/x.py", "# Licensed under the Apache License, Version 2.0\ncode"),
        (3, "a/b/y.py", "code without a notice"),
        (4, "a/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (5, "a/c/d/z.py", None),
        (6, "e/z.py", "A driving license is needed to rent a car here"),
        (7, None, "All rights reserved."),
        (7, None, "All rights reserved."),
    ]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"), notices(spark)).collect()
    assert sorted(((r.doc_id, r.licence, r.found_in) for r in found), key=str) == [
        (1, "MIT", "a/LICENSE"),
        (2, "Apache-2.0", "a/b/x.py"),
        (3, "MIT", "a"),
        (4, "GPL-3.0", "a/c/COPYING"),
        (5, "GPL-3.0", "a/c"),
        (6, None, None),
        (7, "Proprietary", None),
        (7, "Proprietary", None),
    ]
    for docs in (odd_documents, no_documents):
        assert scan_licences(docs.withColumnRenamed("source", "path"), notices(spark)).count() == docs.count()


def test_headers_and_licence_files_count_as_a_whole(spark):
    apache = "Copyright 2021 The Example Authors. All Rights Reserved.\n\n" + "".join(APACHE_HEADER).replace('"); ', '");\n').replace(". ", ".\n")
    gnu = "".join(GNU_HEADER).format(name="General Public License", version=3)
    wrapped = textwrap.fill(gnu, 70)
    files = {
        "a.py": ("".join(f"# {line}\n" for line in apache.split("\n")) + "import os\nprint(os.name)\n" * 50, "Apache-2.0"),
        "b.txt": (" ".join(apache.split()), "Apache-2.0"),
        "c.c": (f"/*\n{wrapped}\n*/\nint main(void) {{ return 0; }}\n" + "int x;\n" * 200, "GPL-3.0"),
    }
    files |= {f"{path.stem}/LICENSE": (path.read_text(encoding="utf-8"), path.stem) for path in TEXTS.glob("*.txt")}
    rows = [(k, path, text) for k, (path, (text, _)) in enumerate(files.items())]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"), notices(spark)).collect()
    assert {r.path: r.licence for r in found} == {path: licence for path, (_, licence) in files.items()}


def test_tags_and_short_names(spark):
    gnu = {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"}
    others = {"MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "Unlicense", "CC0-1.0"}
    lines = [(f"SPDX-License-Identifier: {tag}", tag) for tag in gnu | others]
    lines += [(f"// SPDX-License-Identifier: {tag}-{kind}", tag) for tag in gnu for kind in ("only", "or-later")]
    lines += [("# License: BSD 3 clause", "BSD-3-Clause"), ("License: GPLv3", "GPL-3.0"), ("Licensed under the LGPL v2.1.", "LGPL-2.1"), ("License: Apache 2.0", "Apache-2.0")]
    rows = [(k, f"{k}.py", f"{line}\nimport os\n") for k, (line, _) in enumerate(lines)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"), notices(spark)).collect()
    assert {lines[r.doc_id][0]: r.licence for r in found} == dict(lines)


def test_creative_commons_and_unknown_licences_are_not_inherited_over(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "a.txt", "Some text.\nLicensed under CC BY-NC 4.0.\nMore text."),
        (3, "b.txt", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        (4, "c.txt", "Photo: CC BY 4.0"),
        (5, "d.txt", "Licensed under the Example Company Source Terms, Version 2.0."),
        (6, "e.go", "// Copyright 2009 The Example Authors.\n// Use of this source code is governed by a license\n// that can be found in the LICENSE file."),
        (7, "own/LICENSE", "Example Company licence: ask us before you use any of this."),
        (8, "own/f.txt", "Text without a notice"),
    ]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string"), notices(spark)).collect()
    assert sorted((r.doc_id, r.licence, r.found_in) for r in found) == [
        (1, "MIT", "LICENSE"),
        (2, "CC-BY-NC-4.0", "a.txt"),
        (3, "CC-BY-SA-3.0", "b.txt"),
        (4, "CC-BY-4.0", "c.txt"),
        (5, None, "d.txt"),
        (6, "MIT", ""),
        (7, None, "own/LICENSE"),
        (8, None, "own"),
    ]


def test_pipeline_keeps_the_wanted_languages(spark, documents):
    known = documents.where("lang IS NOT NULL").select("doc_id", "lang")
    kept = corpus_pipeline.identify_language(spark, documents, "", languages=["de"]).select("doc_id").join(known, "doc_id")
    assert kept.where("lang = 'de'").count() >= 0.97 * known.where("lang = 'de'").count()
    assert kept.where("lang <> 'de'").count() <= 0.03 * kept.count()


def test_pipeline_keeps_columns_and_clean_documents(spark, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count()
        kept = sorted(r.doc_id for r in docs.collect() if r.doc_id)
        assert kept in ([1, 3, 7, 8, 9], [])
