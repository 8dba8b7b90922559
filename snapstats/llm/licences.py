"""Licence statements, headers and texts in documents, found by their similarity to templates.

A passage and a template are reduced to lower-case words. Their similarity is the Dice
coefficient of their sets of word pairs: twice the shared pairs over the sum of both sizes.
Passages are the lines of a text, the whole text, and every run of as many words as a
template has.

A similar passage shares so many of a template's pairs that it can't lack all of a few
chosen ones. Most texts have none of these and are done after one look at their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib import resources

from pyspark.sql import DataFrame, functions as F

#: Usual statements that put a text under a licence, by the licence's SPDX identifier.
STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Released under the 3-clause BSD License.",
    "BSD-2-Clause": "Released under the 2-clause BSD License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright to this work. CC0 1.0.",
}
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details."
)
#: Notices that the licences ask for at the top of a file.
HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        "the specific language governing permissions and limitations under the License."
    ),
    "GPL-3.0": _GNU.format("GNU General Public License", 3),
    "GPL-2.0": _GNU.format("GNU General Public License", 2),
    "LGPL-3.0": _GNU.format("GNU Lesser General Public License", 3),
    "LGPL-2.1": _GNU.format("GNU Lesser General Public License", "2.1"),
    "AGPL-3.0": _GNU.format("GNU Affero General Public License", 3),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
}
LEAST_SIMILARITY = 0.8
#: Matches sort by ``loss``: how many pairs a match lies above the least similarity, negated.
_NO_MATCH = "CAST(array() AS array<struct<loss: double, licence: string, first: int, last: int, similarity: double>>)"


def known_templates() -> list[tuple[str, str]]:
    """(licence, text) of all statements, headers and licence texts."""
    files = (resources.files(__package__) / "licence_texts").iterdir()
    return [*STATEMENTS.items(), *HEADERS.items(), *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files)]


def _with(name: str, value: str, use: str) -> str:
    """``use``, in which ``name`` stands for a value that is computed once."""
    return f"get(transform(array({value}), {name} -> {use}), 0)"


def _words(text: str) -> str:
    """Lower-case runs of letters and digits."""
    # the lower case of a dotted capital I has a mark that would cut the word
    return rf"array_remove(split(lower(replace({text}, 'İ', 'i')), r'[^\p{{L}}\p{{N}}]+'), '')"


def _pairs(words: str) -> str:
    """All neighbouring words in order, each pair as one text."""
    return f"transform(slice({words}, 2, greatest(size({words}) - 1, 0)), (word, i) -> concat(get({words}, i), ' ', word))"


def _one_of(pairs: Iterable[str]) -> str:
    return "IN (" + ", ".join(f"'{p}'" for p in pairs) + ")"


def _least_shared(size: int, least: float) -> int:
    """How many of a template's pairs every similar passage has."""
    return next(s for s in range(1, size + 1) if 2 * s / (size + s) >= least)


def _match(licence: str, first: str, last: str, shared: str, sizes: str, least: float) -> str:
    return (
        f"named_struct('loss', {least}D * {sizes} - 2 * {shared}, 'licence', {licence}, 'first', {first}, 'last', {last}, "
        f"'similarity', 2D * {shared} / {sizes})"
    )


def _similar(pairs: str, first: str, last: str, forms: str, least: float) -> str:
    """Matches of one passage, given its distinct pairs, with all templates."""
    sizes = f"(size(t.pairs) + size({pairs}))"
    near = f"filter({forms}, t -> 2D * least(size(t.pairs), size({pairs})) / {sizes} >= {least}D)"
    match = _match("t.licence", first, last, "shared", sizes, least)
    return (
        f"filter(transform({near}, t -> {_with('shared', f'size(array_intersect({pairs}, t.pairs))', match)}), "
        f"m -> m.similarity >= {least}D)"
    )


def _runs(licence: str, n_words: int, pairs: list[str], least: float) -> str:
    """Runs of ``n_words`` words that are similar to a template; of overlapping ones, the best.

    The run moves on pair by pair. A pair counts when it enters, unless the run has it
    already, and no longer when it leaves, unless the run has it again.
    """
    length, known = n_words - 1, _one_of(pairs)

    def seen(end: str) -> str:
        first, sizes, last = f"({end} - {length - 1})", f"({len(pairs)} + z.own)", "get(z.found, size(z.found) - 1)"
        new = f"array({_match(f"'{licence}'", first, f'{end} + 2', 'z.shared', sizes, least)})"
        return (
            f"CASE WHEN {first} < 0 OR 2D * z.shared / {sizes} < {least}D THEN z.found "
            f"WHEN coalesce({last}.last <= {first}, true) THEN concat(z.found, {new}) "
            f"WHEN 2D * z.shared / {sizes} > {last}.similarity THEN concat(slice(z.found, 1, size(z.found) - 1), {new}) "
            "ELSE z.found END"
        )

    enters, left = f"x.before <= x.at - {length}", f"get(_places, x.at - {length})"
    leaves = f"coalesce({left}.after >= x.at, false)"
    return f"""
        CASE WHEN size(_places) >= {length} AND size(filter(_distinct, p -> p {known})) >= {_least_shared(len(pairs), least)}
        THEN aggregate(
            _places, named_struct('own', 0, 'shared', 0, 'found', {_NO_MATCH}),
            (z, x) -> named_struct(
                'own', z.own + int({enters}) - int({leaves}),
                'shared', z.shared + int({enters} AND x.pair {known}) - int({leaves} AND {left}.pair {known}),
                'found', {seen("(x.at - 1)")}
            ),
            z -> {seen("(size(_places) - 1)")}
        ) ELSE {_NO_MATCH} END"""


def find_licences(
    documents: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST_SIMILARITY
) -> DataFrame:
    """Documents with ``licences``: an array of (licence, similarity, passage).

    ``templates`` are (licence, text), by default all that are known here. Passages with a
    similarity of ``least`` or more count. Of those that overlap, the one stays that lies the
    most pairs above it, so that a licence's text comes before the statements in it (ties:
    the first by name). The order is that of the text. Null and empty texts have an empty
    array; templates of fewer than two words match nothing. A column ``licences`` is
    replaced; other columns stay, and so do repeated rows.
    """
    texts = documents.sparkSession.createDataFrame(
        sorted(known_templates() if templates is None else templates), "licence string, text string"
    )
    known = [
        (t.licence, len(t.words), list(dict.fromkeys(f"{a} {b}" for a, b in zip(t.words, t.words[1:]))))
        for t in texts.select("licence", F.expr(_words("text")).alias("words")).collect() if len(t.words or []) > 1
    ]
    if not known:
        return documents.withColumn("licences", F.expr("CAST(array() AS array<struct<licence: string, similarity: double, passage: string>>)"))
    # a similar passage has one of these at least; long pairs are the rarest in other texts
    signs = {p for _, _, pairs in known for p in sorted(pairs, key=len)[_least_shared(len(pairs), least) - 1 :]}
    forms = "array(" + ", ".join(
        f"named_struct('licence', '{licence}', 'pairs', split('{'|'.join(pairs)}', '[|]'))" for licence, _, pairs in known
    ) + ")"

    has_sign = f"CASE WHEN exists(pairs, p -> p {_one_of(sorted(signs))}) THEN pairs ELSE CAST(array() AS array<string>) END"
    rows = documents.withColumn("_pairs", F.expr(_with("words", _words("text"), _with("pairs", _pairs("words"), has_sign))))
    place = """named_struct(
        'at', x.at, 'pair', x.pair,
        'before', IF(get(o, i - 1).pair = x.pair, get(o, i - 1).at, -2147483647),
        'after', IF(get(o, i + 1).pair = x.pair, get(o, i + 1).at, 2147483647))"""
    in_order = "sort_array(transform(_pairs, (p, i) -> named_struct('pair', p, 'at', i)))"
    rows = rows.withColumns({
        "_places": F.expr(_with("o", in_order, f"sort_array(transform(o, (x, i) -> {place}))")),
        "_distinct": F.array_distinct("_pairs"),
    })
    line = _with("words", _words("line"), _with("pairs", f"array_distinct({_pairs('words')})", f"""named_struct(
        'at', z.at + size(words), 'found', concat(z.found, {_similar("pairs", "z.at", "z.at + size(words)", "_forms", least)}))"""))
    lines = f"aggregate(split(text, '\n'), named_struct('at', 0, 'found', {_NO_MATCH}), (z, line) -> {line}, z -> z.found)"
    whole = _similar("_distinct", "0", "size(_places) + 1", "_forms", least)
    runs = ", ".join(_runs(*t, least) for t in known)
    found = f"CASE WHEN size(_places) > 0 THEN sort_array(concat({lines}, {whole}, {runs})) ELSE {_NO_MATCH} END"
    rows = rows.withColumn("_found", F.expr(found.replace("_forms", forms)))
    apart = f"""aggregate(_found, {_NO_MATCH}, (chosen, m) ->
        IF(exists(chosen, c -> c.first < m.last AND m.first < c.last), chosen, concat(chosen, array(m))))"""
    passage = r"""concat(
        array_join(slice(parts, m.first + 1, m.last - m.first - 1), ''), regexp_extract(get(parts, m.last - 1), r'^\S+', 0))"""
    parts = r"IF(size(_found) > 0, regexp_extract_all(text, r'[\p{L}\p{N}]+[^\p{L}\p{N}]*', 0), CAST(array() AS array<string>))"
    in_text = f"array_sort({apart}, (a, b) -> a.first - b.first)"
    licences = _with("parts", parts, f"""transform({in_text}, m -> named_struct(
        'licence', m.licence, 'similarity', m.similarity, 'passage', {passage}))""")
    return rows.withColumn("licences", F.expr(licences)).drop("_pairs", "_places", "_distinct", "_found")
