"""Licence texts and notices recognised by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.sizes import broadcast_if_small
from emporium.session import work_root

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: (SPDX id, text) of short licences and of the notices by which works name a licence.
KNOWN_LICENSES = (
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _AS_IS),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n" + _AS_IS),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

#: The MIT text often stands without its title.
KNOWN_LICENSES += (("MIT", KNOWN_LICENSES[0][1].removeprefix("MIT License\n\n")),)

#: Digests of long licence texts as ``license_digests`` makes them: digest, size and SPDX id, parted by tabs.
#: They cover the texts with and without their appendix on how to apply them.
LONG_TEXTS = Path(__file__).with_name("license_texts.tsv")

#: Spellings, each with the one it counts as.
SPELLINGS = {
    "licence": "license", "organisation": "organization", "authoris": "authoriz", "recognis": "recogniz",
    "non infringement": "noninfringement", "sub license": "sublicense", "acknowledgement": "acknowledgment",
    "favour": "favor", "merchantibility": "merchantability", "https": "http",
}


#: How a copyright statement begins, in small letters.
_STATED = r"[^a-z0-9©]*(?:copyright|©|\(c\))\s*(?:\(c\)|©|[0-9]{4}|by\b|:)"
#: Words that begin a licence or notice, also where no full stop ends the statement before them.
_OPENING = r"\b(?:permission (?:is hereby granted|to use)|redistribution and use|licen[cs]ed under|released under|this (?:work|program|software|file|library) is|spdx-license)"
#: A full stop that ends a sentence, and not an initial or a short form in a name.
_STOP = r"(?<!\b(?:[a-z]|inc|ltd|co|corp|jr|sr|dr|st|al))\.(?=\s|$)"
_STATEMENTS = rf"^(?:{_STATED}.*?(?:{_STOP}|(?={_OPENING})|$)(?:\W*all rights reserved\b\W*)?)+"


def canonical_line(line: Column) -> Column:
    """A line in small letters and digits, words joined by one space, without copyright statements at its start."""
    line = F.regexp_replace(F.lower(line), _STATEMENTS, "")
    plain = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
    for other, kept in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(kept))
    return F.when(plain == "all rights reserved", "").otherwise(plain)


def _forms(text: Column | str) -> Column:
    """Per line its canonical form, and whether it begins with a copyright statement."""
    return F.transform(F.split(text, "\n"), lambda x: F.struct(canonical_line(x).alias("form"), F.lower(x).rlike(f"^{_STATED}").alias("stated")))


def _whole(forms: str) -> Column:
    """The forms of a whole text: with what follows copyright statements on their lines, and without it."""
    texts = [F.transform(forms, lambda x: x["form"]), F.transform(forms, lambda x: F.when(x["stated"], "").otherwise(x["form"]))]
    return F.array_distinct(F.array(*[F.array_join(F.array_remove(x, ""), " ") for x in texts]))


def license_digests(known: DataFrame) -> DataFrame:
    """digest, size, license_id: the forms by which the texts of ``known`` are recognised."""
    forms = known.select("license_id", _forms("text").alias("forms")).select("license_id", F.explode(_whole("forms")).alias("form"))
    return forms.where("form != ''").select(F.sha2("form", 256).alias("digest"), F.length("form").alias("size"), "license_id").dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, line, license_id: documents, and single lines of them, that are a known licence text or notice.

    A whole document that is one has line 0; lines count from 1, and the only line
    of a document is listed as both.  Texts are equal if their words are, letter case, punctuation,
    copyright statements and equivalent spellings aside.  ``known`` has license_id and
    text and defaults to ``KNOWN_LICENSES`` and ``LONG_TEXTS``; texts without words are left out of
    it.  Null and blank texts match nothing; repeated rows are each reported.
    """
    work_root(docs.sparkSession)
    if known is None:
        spark = docs.sparkSession
        long_texts = [(d, int(n), x) for d, n, x in (r.split("\t") for r in LONG_TEXTS.read_text().splitlines())]
        known = license_digests(spark.createDataFrame(KNOWN_LICENSES, "license_id string, text string"))
        known = known.unionByName(spark.createDataFrame(long_texts, "digest string, size int, license_id string")).checkpoint()
    else:
        known = license_digests(known).checkpoint()
    longest = known.agg(F.max("size")).first()[0] or 0
    forms = docs.select(F.col(id_col).alias("id"), _forms(text_col).alias("forms"))
    whole = F.transform(_whole("forms"), lambda x: F.struct(F.lit(0).alias("line"), x.alias("form")))
    lines = F.transform("forms", lambda x, k: F.struct((k + 1).alias("line"), x["form"].alias("form")))
    units = forms.select("id", F.explode(F.concat(whole, lines)).alias("unit")).select("id", "unit.*")
    units = units.where((F.col("form") != "") & (F.length("form") <= longest)).select("id", "line", F.sha2("form", 256).alias("digest"))
    return units.join(broadcast_if_small(known), "digest").select(F.col("id").alias(id_col), "line", "license_id")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that are, or hold as a line, a known licence text or notice."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
