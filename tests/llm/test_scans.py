"""Spans found in whole texts against plain patterns, on made-up secrets and personal data."""

import re
from pathlib import Path

from pyspark.sql import functions as F

from marketlens.llm import license_scan, sanitize, secret_scan


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_secrets_equal_plain_patterns():
    # All credentials here are made up for the test.
    hexes = "0123456789abcdef" * 2
    texts = [
        "", "Tokens: token='abcdef' TOKEN = x, password:secret=hunter22; api_key := apikey=123456",
        f"é😀 {hexes} AKIA{'Z' * 16} AKIAZZ akia{'Z' * 16} {hexes[:23]}", "token token: token: abc_def-7 secretsecret=aaaaaa",
    ]
    plain = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    for text in texts:
        want = [("assign", *m.span()) for m in plain.finditer(text) if len(m[1]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secret_scan.find(text) == sorted(want, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_only_tokens_with_a_valid_checksum():
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"  # made up
    good = f"ghp_{body}{secret_scan.checksum(body)}"
    assert secret_scan.find(f"x {good} y") == [("checked", 2, 42)]
    assert secret_scan.find(f"x {good[:-1]}! y") == []


def test_secret_column_keeps_odd_rows(spark):
    docs = _docs(spark, [None, "", "token=abcdef", "token=abcdef"])
    assert [len(r[0]) for r in docs.orderBy("doc_id").select(secret_scan.secret_spans(F.col("text"))).collect()] == [0, 0, 1, 1]


def test_personal_data_spans(spark):
    # Made-up contact data; 4111111111111111 is the well-known test card number.
    texts = [
        "😀 ann@example.org, 300.1.1.1 10.0.0.255, 4111 1111 1111 1111 +1 (555) 010-9999",
        None, "", "a" * 30_000 + "@", "4111111111111112, 1.2.3 a@b +12", "a.b@c.d.e%x@y.z 1.2.3.4.5.6.7.8",
    ]
    found = {r["doc_id"]: [(sanitize.KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in sanitize.find_personal_data(_docs(spark, texts)).collect()}
    text = texts[0]
    spot = lambda kind, value: (kind, text.index(value), text.index(value) + len(value))
    assert found[0] == [spot("email", "ann@example.org"), spot("ip", "10.0.0.255"), spot("card", "4111 1111 1111 1111"), spot("phone", "+1 (555) 010-9999")]
    assert found[1] == found[2] == found[3] == found[4] == []
    assert found[5] == [("email", 0, 9), ("email", 9, 15), ("ip", 16, 23), ("ip", 24, 31)]


def test_words_that_reveal_an_entity_are_removed(spark):
    # A made-up person who is named only next to their address.
    fillers = [f"the weather in town number {i} was fine and the people were glad about it" for i in range(60)]
    named = [f"{start} the Quixworth family at quix@example.org and the rest" for start in ("meet", "see", "write")]
    named = [text.replace("family", word) for text, word in zip(named, ["people", "house", "family"])]
    docs = _docs(spark, fillers + named)
    spans = sanitize.find_personal_data(docs)
    clean = {r["doc_id"]: r["clean"] for r in docs.join(spans, "doc_id").select("doc_id", sanitize.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert all(clean[i] == text for i, text in enumerate(fillers))
    assert all("Quixworth" not in clean[i] and "[email]" in clean[i] and " the " in clean[i] for i in range(60, 63))


def test_licenses(spark):
    known = {r["license"]: r["text"] for r in license_scan.known_licenses(spark).collect() if len(r["text"]) > 300}
    copy = "Copyright (c) 2020 Someone\n" + known["MIT"].replace("license", "licence").replace(",", " ").upper()
    texts = [copy, "code\n# Licensed under the Apache License, Version 2.0.\nmore", "a license to speak", None, "", known["ISC"] + " but"]
    found = {tuple(r) for r in license_scan.find_licenses(_docs(spark, texts)).collect()}
    assert {(0, None, "MIT"), (1, 1, "Apache-2.0")} <= found
    assert {doc for doc, _, _ in found} <= {0, 1, 5} and (5, None, "ISC") not in found


def test_usual_notices_and_long_license_texts(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This software is released under the MIT license": "MIT",
        "# This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
    }
    folder = Path(license_scan.__file__).parent / "license_texts"
    gpl, apache = (folder / "GPL-2.0.txt").read_text(), (folder / "Apache-2.0.txt").read_text()
    texts = ["\n".join(["text", *notices, "Licensed under nothing"]), gpl, apache[: apache.index("APPENDIX")], gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307")]
    found = sorted((r["doc_id"], r["line"], r["license"]) for r in license_scan.find_licenses(_docs(spark, texts)).where("doc_id = 0 or line is null").collect())
    assert found == [*((0, i, name) for i, name in enumerate(notices.values(), 1)), (1, None, "GPL-2.0"), (2, None, "Apache-2.0"), (3, None, "GPL-2.0")]


def test_names_far_from_an_entity_seen_once_are_removed(spark):
    # A made-up person whose address stands in one text only, some sentences away from the name.
    fillers = [f"the weather in town number {i} was fine and the people were glad about it" for i in range(60)]
    text = "Quixworth was fine. " + "the people were glad about the weather in town. " * 4 + "quix@example.org was glad. the town and Quixworth"
    docs = _docs(spark, [*fillers, text])
    spans = sanitize.find_personal_data(docs)
    clean = {r["doc_id"]: r["clean"] for r in docs.join(spans, "doc_id").select("doc_id", sanitize.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert clean == {**dict(enumerate(fillers)), 60: text.replace("Quixworth", "").replace("quix@example.org", "[email]")}


def test_words_met_once_stay_and_long_lists_of_addresses_finish(spark):
    # Made-up addresses; the invented words are rare but name nobody.
    rare = " ".join(f"zor{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200))
    log = " ".join(f"user{i}@example.org" for i in range(100_000))
    found = {r["doc_id"]: r["spans"] for r in sanitize.find_personal_data(_docs(spark, [f"{rare} ann@example.org", log, "éann@example.org"] + ["plain"] * 20)).collect()}
    assert [s["kind"] for s in found[0]] == [0]
    assert len(found[1]) == 100_000 and found[1][-1]["end"] == len(log)
    assert [tuple(s) for s in found[2]] == [(1, 0, 16)]


def test_another_table_of_licenses(spark, monkeypatch):
    known = spark.createDataFrame([("own", "Distributed under our own terms"), ("none", "")], "license string, text string")
    docs = _docs(spark, ["It is released under the our own terms.", "our own terms"])
    for limit in (license_scan.BROADCAST_DIGESTS, 0):
        monkeypatch.setattr(license_scan, "BROADCAST_DIGESTS", limit)
        assert [tuple(r) for r in license_scan.find_licenses(docs, known).collect()] == [(0, None, "own")]
