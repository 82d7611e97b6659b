"""Licence detection by canonical digest.

A text is reduced to a canonical form: small letters, no punctuation, no copyright lines,
one form for equivalent spellings. Two copies of a licence then have the same digest
however they were typed, and a hash join with the digests of known licences names them.
Whole documents are looked up, and every line by itself, since documents often carry a
licence as a one-line notice.

Defined results for odd input: null and empty texts match nothing; rows that share a
``doc_id`` (null included) are one document, whose findings each of the rows returns.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import read_corpus

# What follows the word "copyright" where a line of running text happens to begin with it.
# Otherwise a year, "(c)" or a holder's name follows.
_PROSE = (r"""[ \t]*+(?:$|[",.;)”]|(?:holders?|owners?|ownership|notices?|interests?|laws?|licen[cs]es?|statements?|disclaimers?"""
          r"|doctrines?|treaty|permission|line|and|or|on|in|also|are|is|if|those|the (?:software|library|program|work))\b)")

# What does not count in a line of a licence: a copyright line, words that only lead to the
# licence's name, ".0" after a version, white space and punctuation.
NOISE = (rf"^[ \t*/#;-]*+(?:copyright\b(?!{_PROSE})|\(c\)(?! (?:you|under)\b)|©|all rights reserved).*+$"
         r"|\b(?:the|a|an|of|is|this|work|software|file|program|project|version|v(?=[0-9])|terms"
         r"|licen[cs]ed|released|distributed|available|published|under)\b"
         r"|\.0(?![0-9])|[^\p{L}\p{N}]++")

# Spelling variants differ in these letters (licence and license, organisation and
# organization, favour and favor, fulfil and fulfill, judgement and judgment,
# merchantibility and merchantability): the first three become one, the last three go.
SPELLING = ("czieul", "ssa")

# One-line notices, and the licence each names.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
]

_BSD_HEAD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_TAIL = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Full texts of short licences, without title and copyright line.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("BSD-2-Clause", _BSD_HEAD + _BSD_TAIL),
    ("BSD-3-Clause", _BSD_HEAD + """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission.
""" + _BSD_TAIL),
]

# Titles that often stand above these texts.
TITLES = [
    ("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("ISC", "ISC License"), ("ISC", "ISC License (ISC)"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "The 2-Clause BSD License"),
    ("BSD-2-Clause", "Simplified BSD License"), ("BSD-2-Clause", 'BSD 2-Clause "Simplified" License'),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "The 3-Clause BSD License"), ("BSD-3-Clause", "New BSD License"),
    ("BSD-3-Clause", "Modified BSD License"), ("BSD-3-Clause", 'BSD 3-Clause "New" or "Revised" License'),
]


# Licences whose full texts are files of their own, below license_texts.
LONG_TEXTS = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]


def long_text(name: str) -> str:
    return (resources.files("tessera.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")


def _forms(text: str) -> set[str]:
    """A long text as it is and with each paragraph on one line, which puts its example of a
    copyright line elsewhere; both also without the appendix on how to apply the licence."""
    terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)\s", text)[0]
    return {form for t in (text, terms) for form in (t, "\n\n".join(" ".join(p.split()) for p in re.split(r"\n\s*\n", t)))}


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licences, with and without a title, and notices: ``license``, ``text``."""
    texts = dict(TEXTS)
    titled = [(name, f"{title}\n\n{texts[name]}") for name, title in TITLES]
    long = [(name, form) for name in LONG_TEXTS for form in sorted(_forms(long_text(name)))]
    return spark.createDataFrame(NOTICES + TEXTS + titled + long, "license string, text string")


def canonical_lines(text: Column) -> Column:
    """The lines of a text without case, punctuation, copyright lines and variant spellings.
    They serve for comparison only and are not readable."""
    return F.transform(F.split(F.lower(text), "\r?\n"),
                       lambda line: F.translate(F.regexp_replace(line, NOISE, ""), *SPELLING))


def _digests(texts: DataFrame, text: str) -> DataFrame:
    """Replaces ``text`` by ``__digests``: that of the whole text first, then that of each line."""
    lines = texts.withColumn("__lines", canonical_lines(F.col(text))).drop(text)
    whole = F.array(F.array_join("__lines", ""))
    return lines.withColumn("__digests", F.transform(F.concat(whole, "__lines"), lambda x: F.sha2(x, 256))).drop("__lines")


def find_licenses(documents: DataFrame, licenses: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``text_license`` (the licence that the whole text is, or null) and ``notices``
    (sorted licences that single lines name) to every document.

    ``licenses`` has ``license`` and ``text``. Digests of all units meet those of the
    licences in one join; only matches are grouped.
    """
    known = _digests(licenses.select("license", "text"), "text").select("license", F.col("__digests")[0].alias("__digest")).distinct()
    nothing = F.sha2(F.lit(""), 256)
    units = (_digests(documents.select(F.col("doc_id").alias("__doc"), F.col(text).alias("__text")), "__text")
             # The outer form keeps Spark from computing the digests once more to skip empty arrays.
             .select("__doc", F.posexplode_outer("__digests").alias("__unit", "__digest"))
             .filter(F.col("__digest") != nothing))
    matches = (units.join(known, "__digest").groupBy("__doc")
               .agg(F.min(F.when(F.col("__unit") == 0, F.col("license"))).alias("text_license"),
                    F.array_sort(F.collect_set(F.when(F.col("__unit") > 0, F.col("license")))).alias("notices")))
    kept = [documents[c] for c in documents.columns if c not in ("text_license", "notices")]
    return (documents.join(matches, documents["doc_id"].eqNullSafe(matches["__doc"]), "left")
            .select(*kept, matches["text_license"], F.coalesce(matches["notices"], F.array().cast("array<string>")).alias("notices")))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licence its whole text is, the licences its lines name, and how
    many these are."""
    documents = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = find_licenses(documents, known_licenses(spark))
    return found.select("doc_id", "text_license", F.array_join("notices", ",").alias("notices"),
                        F.size("notices").cast("long").alias("n_notices"))
