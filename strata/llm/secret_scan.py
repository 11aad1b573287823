"""Finds credentials in texts with SQL functions alone.

Known shapes are found by pattern. Other strings are judged by the Shannon entropy of a window that
slides over them: one character enters, one leaves, and only their two counts change. Strings of a
harmless form are suppressed by an allow-list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length. Runs are matched whole.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Whole runs of 20 or more characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
#: Bits a character in a window of 20: of hexadecimal digits, and of all others. Random strings have 3.4 and 4.0.
WINDOW, HEX_BITS, OTHER_BITS = 20, 3.0, 3.6
#: Identifiers, names joined by hyphens or underscores, paths, and strings without a letter.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[A-Za-z]*[0-9]*([-_/=+]+([A-Za-z]+|[0-9]+|[A-Za-z]+[0-9]{1,4})?)*$",
    r"^[^A-Za-z]*$",
)
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of all matches of ``pattern`` whose text ``keep`` accepts; positions follow from the texts between matches."""

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["before"])
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        kept = F.when(keep(item["match"]), F.array(span)).otherwise(F.array().cast(_SPAN))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    # The text after the last match comes with a null match, which no rule keeps.
    items = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(items, empty, step, lambda state: state["spans"])).otherwise(F.array().cast(_SPAN))


def window_entropy(string: Column) -> Column:
    """The highest entropy, in bits a character, of ``WINDOW`` characters in a row; 0 if ``string`` is shorter."""

    def part(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def step(state: Column, move: Column) -> Column:
        event, char = move["event"], move["char"]
        change = F.signum(event).cast("int")
        count = F.get(state["counts"], char)
        total = state["sum"] + part(count + change) - part(count)
        full = F.when(event >= WINDOW, F.log2(F.lit(WINDOW)) - total / WINDOW).otherwise(0.0)
        return F.struct(
            F.transform(state["counts"], lambda c, i: c + F.when(i == char, change).otherwise(0)).alias("counts"),
            total.alias("sum"),
            F.greatest(state["best"], full).alias("best"),
        )

    # Character i enters as event i; once the window is full, the oldest leaves before as a negative event.
    moves = F.transform(
        F.sequence(F.lit(1), F.length(string)), lambda i: F.when(i > WINDOW, F.array(WINDOW - i, i)).otherwise(F.array(i))
    )
    moves = F.transform(
        F.flatten(moves),
        lambda e: F.struct(e.alias("event"), (F.position(F.substr(string, F.abs(e), F.lit(1)), F.lit(ALPHABET)) - 1).alias("char")),
    )
    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best")
    )
    return F.aggregate(moves, start, step, lambda state: state["best"])


def _random(string: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    least = F.when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(OTHER_BITS)
    return F.when(allowed, False).otherwise(window_entropy(string) >= least)


def _listed(spans: Column, kinds: list[str]) -> Column:
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan(documents: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the secrets in every document's whole text.

    ``base_spans`` has the matches of ``KINDS``, leftmost and without overlap within a kind; ``spans`` has
    those and the random-looking strings that none of them touches, as kind ``entropy``. Both are
    texts ``kind:start:end``, joined by commas in order of start, in code points, the end exclusive.
    ``n_<kind>`` counts each kind. A null text counts as empty.
    """
    kinds = [name for name, *_ in KINDS]
    text = F.coalesce("text", F.lit(""))
    found = []
    for kind, (_, pattern, group, least) in enumerate(KINDS):
        found.append(_spans(text, pattern, kind, lambda m, p=pattern, g=group, n=least: F.length(F.regexp_extract(m, p, g)) >= n))
    texts = documents.select(*keep, *(spans.alias(f"_{kind}") for kind, spans in enumerate(found)), _spans(text, CANDIDATE, len(KINDS), _random).alias("_random"))
    base = F.array_sort(F.concat(*(F.col(f"_{kind}") for kind in range(len(KINDS)))))
    apart = F.filter("_random", lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return texts.withColumn("_base", base).select(
        *keep,
        *(F.size(f"_{kind}").cast("long").alias(f"n_{name}") for kind, name in enumerate(kinds)),
        _listed(F.col("_base"), kinds).alias("base_spans"),
        _listed(F.array_sort(F.concat("_base", apart)), [*kinds, "entropy"]).alias("spans"),
    )
