"""Licences and licence notices, by digests of canonical text.

A text is brought into a canonical form that all faithful copies of a licence
share: lower case, no copyright lines, one spelling of words written in several
ways, and single spaces instead of punctuation and line breaks. The digest of
an entire document and of each of its lines is then looked up among the digests
of known licence texts and one-line notices by a hash join.

Known texts lie in ``license_texts/``, named by licence and, after ``_``, by
edition. They are also known without their title, without the advice that
follows the terms, and with older addresses. Notices are known by the short and
long names of each licence, as all usual openings of a notice are compared as
one. Any other table of
``license`` and ``text`` can be used. Null and empty texts match nothing, rows are independent,
and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences recognised by their one-line notices, and names of each.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache License v2", "Apache 2", "Apache v2"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "2-Clause BSD License", "BSD 2-Clause \"Simplified\" License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "3-Clause BSD License", "Modified BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal", "CC0", "Creative Commons Zero", "CC0 1.0 Universal Public Domain Dedication"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL v2.0", "MPLv2"],
}
for _short, _long, _versions in [
    ("GPL", "General Public License", ["2.0", "3.0"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "Affero General Public License", ["3.0"]),
]:
    for _version in _versions:
        _named = [
            f"{name}{mark}{number}"
            for name in [f"GNU {_long}", f"GNU {_short}", _short]
            for mark in [" version ", " v", " ", "v"]
            for number in {_version, _version.removesuffix(".0")}
        ]
        _later = [f"{name}{more}" for name in _named for more in [" or later", " or any later version", " or (at your option) any later version", " only"]]
        NAMES[f"{_short}-{_version}"] = _named + _later + [f"{_short}-{_version}-only", f"{_short}-{_version}-or-later"]
for _code, _terms in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _area in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}.items():
        _spelled = {_terms, _terms.replace("NonCommercial", "Non-Commercial").replace("ShareAlike", "Share-Alike").replace("NoDerivatives", "NoDerivs")}
        _named = [f"{terms} {_version}{area}" for terms in _spelled for area in ["", f" {_area}"]]
        _named += [f"Creative Commons {name}" for name in _named] + [f"Creative Commons {_code} {_version}"]
        NAMES[f"CC-{_code}-{_version}"] = _named + [f"{name} (CC {_code} {_version})" for name in _named]

#: Ways to open a notice, in canonical form; all are compared as ``OPENING``.
SUBJECTS = ["this work", "this project", "this software", "this program", "this library", "this package", "this code", "this file", "this document", "this text", "this content", "this repository", "it"]
VERBS = ["licensed", "released", "distributed", "published", "available", "made available"]
ARTICLES = ["the terms of the", "the", "a"]
OPENING = "licensed under"
_OPENINGS = rf"^(?:(?:{'|'.join(SUBJECTS)}) is )?(?:{'|'.join(VERBS)}) under (?:(?:{'|'.join(ARTICLES)}) )?"

#: Digests are broadcast up to this many (about 10 MB).
BROADCAST_DIGESTS = 100_000

#: Addresses in licence texts that differ between printings.
ADDRESSES = {
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301": ["59 Temple Place, Suite 330, Boston, MA 02111-1307", "675 Mass Ave, Cambridge, MA 02139"],
    "https://": ["http://"],
    "http://": ["https://"],
}

#: Words written in more than one way, and the way they are compared.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "and or": "or",
}


def canonical(text: Column) -> Column:
    """``text`` as it is compared; an empty string if nothing is left."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\n(©]*+(?:copyright|\(c\)|©|all rights reserved)(?=[^\n]*(?:[0-9]{4}|\(c\)|©|reserved))[^\n]*+$", "")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]++", " "), F.lit(" "))
    for variant, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.regexp_replace(F.trim(text), _OPENINGS, f"{OPENING} ")


def _printings(text: str) -> set[str]:
    """A licence text as it is commonly copied."""
    text = re.sub(r"[^\S\n]+", " ", text)
    title, _, body = text.strip().partition("\n\n")
    found = {text, body} if len(title) < 200 else {text}
    for whole in list(found):
        terms, end, _ = whole.partition("END OF TERMS AND CONDITIONS")
        found |= {terms, terms + end}
    for address, others in ADDRESSES.items():
        found |= {one.replace(address, other) for one in found for other in others}
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """Full licence texts and one-line notices as ``license`` and ``text``."""
    paths = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    texts = [(path.stem.split("_")[0], text) for path in paths for text in sorted(_printings(path.read_text()))]
    names = {(id_, name) for id_, names in NAMES.items() for name in [id_, *names]}
    names |= {(id_, f"{name} License") for id_, name in names if not name.endswith("License")}
    notices = [(id_, f"{OPENING} {name}") for id_, name in sorted(names)]
    tags = [(id_, f"SPDX-License-Identifier: {name}") for id_, names in NAMES.items() for name in [id_, *names] if " " not in name]
    return spark.createDataFrame(texts + tags + notices, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, line, license)`` of each match; ``line`` is null where the whole text is the licence."""
    known = known_licenses(docs.sparkSession) if known is None else known
    digests = known.select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).where(canonical(F.col("text")) != "").distinct()
    if digests.limit(BROADCAST_DIGESTS + 1).count() <= BROADCAST_DIGESTS:
        digests = F.broadcast(digests)
    doc_id, text = F.col(id_col).alias("doc_id"), F.col(text_col)
    whole = docs.select(doc_id, F.lit(None).cast("int").alias("line"), canonical(text).alias("text"))
    lines = docs.where(F.contains(text, F.lit("\n"))).select(doc_id, F.posexplode(F.split(text, "\n", -1)).alias("line", "text"))
    units = whole.unionByName(lines.withColumn("text", canonical(F.col("text")))).where("text != ''")
    return units.withColumn("digest", F.sha2("text", 256)).join(digests, "digest").select("doc_id", "line", "license")
