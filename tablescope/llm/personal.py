"""Personal data in texts: strict patterns, and learned judgement beyond them.

Strict patterns with checks (digit counts, Luhn sums, address ranges) give
the certain spans.  Loose generators then propose further, overlapping spans;
boosted trees judge these by format and context, and a threshold calibrated
for high precision selects what is added.  The trees learn from forms that
strict patterns miss: certain spans without their '+', with other separators
or other words before them, against ids, dates, hex strings and the like.

Everything that runs on the documents is a column expression.
"""

from __future__ import annotations

import random
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import boosting
from tablescope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: What stands in a text whenever the kind occurs; saves the dearer search.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]"}
#: The possessive ++ keeps long runs from being tried again and again.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![^\s@<>])[^\s@<>]++@[^\s@<>]++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:[.,:] ?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ ./-]{0,2}[0-9]){11,18}(?![0-9])",
    "phone": r"(?<![0-9])[+(]{0,2}[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?![0-9])",
}
SAMPLE_DOCUMENTS = 20_000  # documents, at most about, that the trees learn from
SAMPLE_SPANS = 300  # certain spans of each kind among them, at most, that are varied
EXAMPLES = 1_500  # right and as many wrong ones of each kind
PRECISION = 0.99
CHUNK = 200  # lengths summed at once

#: Words that announce a value of each kind.
NAMES = {"email": ("mail", "email", "contact"), "ip": ("ip", "host", "address"), "card": ("card", "visa"), "phone": ("tel", "phone", "call", "fax", "mobile")}
#: Values for kinds that a table has few of; # stands for a digit.
VALUES = {"email": ["ann@mail.org", "b.lee@site.com"], "ip": ["1##.1#.1##.##", "##.1##.##.1##"], "card": ["4### #### #### ####", "5### #### #### ####"], "phone": ["+1 (2##) ###-####", "+1 (7##) ###-####"]}
#: What looks similar and is something else.
OTHERS = {
    "email": ["x=@y", "left@^1.#.#", "@@part", "a@b", "user:pw@host", "price@##", "f(x)@g", "#a#f@#c#e", "@media", "w@v#.#"],
    "ip": ["1#:3#:4#:2#", "1, 2, 3, #", "1,###,###,###", "9##.8##.###.###", "#. #. #. #", "1#, 2#, 3#, 4#", "###,###,###,###"],
    "card": ["####.####.####.####", "#### / #### / ####", "20##-0#-1# 1#.3#.4#", "978-#-##-######-#", "################", "#.##############", "##.##.##.##.##.##"],
    "phone": [
        "20##-0#-1#", "1#.0#.20##", "20##-1#-0# 1#.3#", "#######", "########", "##########", "############", "a#f########b#", "978-#-##-######-#",
        "1##.##.1##.##", "#### #### #### ####", "19##-20##", "#.########", "## ### ###", "# ### ### ###", "###-##-####", "##.#### ##.####", "1# 2# 3# 4# 5#", "0#/1#/20##", "####-####",
    ],
}
#: Format and context of a proposal, as expressions over its fields.
FEATURES = {
    "length": "length(p.found)",
    "digits": "length(regexp_replace(p.found, '[^0-9]+', ''))",
    "groups": "size(regexp_extract_all(p.found, '[0-9]+', 0))",
    "letters": "length(regexp_replace(p.found, '[^A-Za-z]+', ''))",
    "dots": "length(p.found) - length(replace(p.found, '.', ''))",
    "plus": "int(startswith(p.found, '+'))",
    "brackets": "int(contains(p.found, '('))",
    "first digit": "coalesce(try_cast(regexp_extract(p.found, '[0-9]', 0) AS int), -1)",
    "first group": "length(regexp_extract(p.found, '[0-9]+', 0))",
    "last group": "length(regexp_extract(p.found, '([0-9]+)[^0-9]*$', 1))",
    "dashes": "length(p.found) - length(replace(p.found, '-', ''))",
    "spaces": "length(p.found) - length(replace(p.found, ' ', ''))",
    "commas and colons": "length(p.found) - length(translate(p.found, ',:', ''))",
    "plausible": "int(p.plausible)",
    "joined before": "int(p.before RLIKE '[\\\\p{L}0-9_=/.-]$')",
    "joined after": "int(p.after RLIKE '^[\\\\p{L}0-9_=/-]')",
    "named before": "int(p.named)",
    "numbered before": "int(lower(p.before) RLIKE '((^|[^\\\\p{L}])(order|id|no|nr|number|isbn|invoice|ref|version|date|token)|#|=)[^a-z0-9]{0,4}$')",
}


def _running(sizes: Column) -> Column:
    """Running totals of an array of lengths, before each element.  Sums go
    chunk by chunk, so that the work stays in proportion to long arrays."""

    def totals(values: Column, start: Column) -> Column:
        def add(done: Column, value: Column) -> Column:
            return F.struct((done["sum"] + value).alias("sum"), F.concat(done["all"], F.array(done["sum"])).alias("all"))

        empty = F.struct(start.cast("long").alias("sum"), F.array().cast("array<bigint>").alias("all"))
        return F.aggregate(values, empty, add, lambda done: done["all"])

    chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(CHUNK)), lambda i: F.slice(sizes, i, CHUNK))

    def whole(chunks: Column) -> Column:
        sums = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b))
        return F.flatten(F.zip_with(chunks, totals(sums, F.lit(0)), totals))

    return F.transform(F.array(chunks), whole)[0]


def matches(text: Column, pattern: str, hint: str) -> Column:
    """All matches of a pattern from left to right: place, end, the text
    found, and up to 12 characters before and after it."""

    def placed(x: Column) -> Column:
        found, gaps = x["found"], x["gaps"]
        steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, hit: F.length(gap) + F.length(hit))
        return F.transform(
            F.arrays_zip(_running(steps).alias("at"), found.alias("hit"), F.slice(gaps, 1, F.size(found)).alias("gap"), F.slice(gaps, 2, F.size(found)).alias("next")),
            lambda m: F.struct(
                (m["at"] + F.length(m["gap"])).alias("start"),
                (m["at"] + F.length(m["gap"]) + F.length(m["hit"])).alias("end"),
                m["hit"].alias("found"),
                F.substring(m["gap"], -12, 12).alias("before"),
                F.substring(m["next"], 1, 12).alias("after"),
            ),
        )

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    none = F.array().cast("array<struct<start: bigint, end: bigint, found: string, before: string, after: string>>")
    return F.when(text.rlike(hint), F.transform(F.array(parts), placed)[0]).otherwise(none)


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]+", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":

        def worth(i: Column) -> Column:  # every second digit from the right counts double
            digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
            return F.when(digit > 9, digit - 9).otherwise(digit)

        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda done, i: done + worth(i))
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def _proposals(text: Column, kind: str, hint: str) -> Column:
    """Loose matches, with what their digits and the words before them say."""
    named = rf"(?:^|[^\p{{L}}])(?:{'|'.join(NAMES[kind])})[^\p{{L}}0-9]{{0,4}}$"

    def plausible(found: Column) -> Column:
        if kind == "email":
            return found.rlike(r"^[\p{L}\p{N}._%+'-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+(?<=\.\p{L}{2,9})$")
        return _valid(kind, F.regexp_replace(found, "[^0-9]+", ".") if kind == "ip" else found)

    return F.transform(
        matches(text, LOOSE[kind], hint),
        lambda m: F.struct(
            *[m[field].alias(field) for field in ("start", "end", "found", "before", "after")],
            plausible(m["found"]).alias("plausible"),
            F.lower(m["before"]).rlike(named).alias("named"),
        ),
    )


def _span(kind: str, m: Column) -> Column:
    place = (F.lit("start"), m["start"], F.lit("kind"), F.lit(KINDS.index(kind)), F.lit("end"), m["end"])
    return F.named_struct(*place)


def certain_spans(text: Column, kind: str) -> Column:
    """Spans of one kind that pattern and checks confirm."""
    valid = F.filter(matches(text, STRICT[kind], HINTS[kind]), lambda m: _valid(kind, m["found"]))
    return F.transform(valid, lambda m: _span(kind, m))


def _digits(rng: random.Random, pattern: str) -> str:
    return re.sub("#", lambda _: str(rng.randrange(10)), pattern)


def _with_check_digit(number: str) -> str:
    """The number with its last digit changed so that the Luhn sum is right."""
    digits = [int(d) for d in number if d.isdigit()][:-1]
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
    return number[:-1] + str(-total % 10)


def _varied(rng: random.Random, kind: str, value: str) -> tuple[str, bool]:
    """A certain value in a form that the strict pattern misses, and whether
    only a word before it tells what it is."""
    groups = re.findall("[0-9]+", value)
    if kind == "email":
        name, host = value.split("@", 1)
        return f"{name}{rng.choice('äéøñ')}@{rng.choice('öüéñ')}{host}", False
    if kind == "ip":
        return rng.choice([". ", ","]).join(groups), True
    if kind == "card":
        whole = "".join(groups)
        return rng.choice([".", "/", "  ", " - "]).join(whole[i : i + 4] for i in range(0, len(whole), 4)), False
    if len(groups) == 4 and rng.random() < 0.7:
        form = rng.choice(["({1}) {2}-{3}", "({1}) {2} {3}", "{1}-{2}-{3}", "{1}.{2}.{3}", "{0} ({1}) {2}-{3}", "{0}-{1}-{2}-{3}"])
        return form.format(*groups), False
    return _digits(rng, rng.choice(["0## #######", "0##/#######", "0### ######", "0###-######", "0## ### ####", "### ####"])), True


def _examples(kind: str, certain: list) -> list[tuple[str, int, int]]:
    """Short texts with the place of the value in them; an empty place if
    the text holds none of the kind."""
    rng = random.Random(kind)
    around = [tuple(re.sub("[0-9@+(]", "", side) for side in (c["before"], c["after"])) for c in certain]
    # A word that announces the kind would make the wrong ones look right.
    around = [a for a in around if not re.search("|".join(NAMES[kind]), a[0].lower())] + [("see the ", " and so on")]
    made = []
    for i in range(EXAMPLES):
        if i < len(certain):
            value = certain[i]["found"]
        else:
            value = _digits(rng, rng.choice(VALUES[kind]))
            value = _with_check_digit(value) if kind == "card" else value
        value, needs_name = _varied(rng, kind, value)
        before, after = rng.choice(around)
        before, after = before.rstrip() + " ", rng.choice([" ", ", ", ". "] if kind != "email" else [" "]) + after.lstrip()
        name = rng.choice(NAMES[kind]) + rng.choice([" ", ": ", ". "])
        right = before + name if needs_name or rng.random() < 0.5 else before
        made.append((right + value + after, len(right), len(right) + len(value)))
        wrong = before + rng.choice(["", "", "order ", "id ", "no. ", "ref: ", "token = "])
        other = value if needs_name and rng.random() < 0.3 else _digits(rng, rng.choice(OTHERS[kind]))
        made.append((wrong + other + after, -1, -1))
    return made


def learn(docs: DataFrame, text_col: str = "text") -> dict[str, str]:
    """For each kind an SQL condition on the features ``p.x`` of a proposal
    that selects it.  Trees are fitted on half of the examples and their
    threshold is calibrated on the other half.  Tables with few or no certain
    spans are made up for by invented values."""
    total = docs.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(total, 1))
    text = F.col(text_col)
    drawn = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_003)) < share * 1_000_003).where(text.rlike("[0-9@]")).select(text.alias("text"))
    selected = {}
    for kind in KINDS:
        strict = F.filter(matches(F.col("text"), STRICT[kind], HINTS[kind]), partial(lambda kind, m: _valid(kind, m["found"]), kind))
        certain = drawn.select(F.explode(strict).alias("p")).select("p.before", "p.found", "p.after")
        certain = certain.where(F.length("found") < 60).orderBy(F.xxhash64("before", "found", "after"), "found").limit(SAMPLE_SPANS).collect()
        names = ["text", "first", "last"]
        examples = docs.sparkSession.createDataFrame(pa.table(dict(zip(names, map(list, zip(*_examples(kind, certain)))))))
        proposals = examples.select(F.explode(_proposals(F.col("text"), kind, "[0-9@]")).alias("p"), "first", "last")
        known = ((F.col("p.start") == F.col("first")) & (F.col("p.end") == F.col("last"))).cast("int")
        values = [F.expr(e).cast("double") for e in FEATURES.values()]
        rows = proposals.select(F.array(*values).alias("x"), known.alias("y"), F.xxhash64("p").alias("draw")).collect()
        rows.sort(key=lambda row: (row["draw"], row["x"], row["y"]))
        x, y = np.array([r["x"] for r in rows]), np.array([r["y"] for r in rows], float)
        fitted, held = np.arange(len(y)) % 2 == 0, np.arange(len(y)) % 2 == 1
        trees = boosting.fit(x[fitted], y[fitted])
        level = boosting.threshold(boosting.log_odds(trees, x[held]), y[held], PRECISION)
        if level is not None:
            selected[kind] = f"{boosting.to_sql(trees, [f'p.x[{i}]' for i in range(len(FEATURES))])} >= {level!r}D"
    return selected


def find_personal_data(docs: DataFrame, selected: dict[str, str], text_col: str = "text") -> DataFrame:
    """Add ``certain`` and ``spans``: arrays of (start, kind, end) by start and
    kind, where kind counts in ``KINDS`` and places are characters, the end
    exclusive.  ``spans`` holds the certain ones and the selected proposals
    that do not touch them.  Both are empty for NULL."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("certain", F.sort_array(F.concat(*[certain_spans(text, kind) for kind in KINDS])))
    features = ", ".join(f"double({e})" for e in FEATURES.values())
    more = []
    for kind, rule in selected.items():
        found = found.withColumn(f"_{kind}", _proposals(text, kind, "@" if kind == "email" else "[0-9]"))
        judged = F.expr(f"filter(transform(_{kind}, p -> struct(p.start, p.end, array({features}) AS x)), p -> {rule})")
        more.append(F.transform(judged, partial(_span, kind)))
    if not more:
        return found.withColumn("spans", F.col("certain"))
    # Most proposals are certain spans themselves; only the rest is compared.
    fresh = F.filter(
        F.array_except(F.concat(*more), F.col("certain")),
        lambda a: ~F.exists("certain", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])),
    )
    return found.withColumn("spans", F.sort_array(F.concat("certain", fresh))).drop(*[f"_{kind}" for kind in selected])


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn(docs))

    def number(kind: int) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(written(F.col("certain")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
