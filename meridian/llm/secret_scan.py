"""Credentials in texts: known formats by pattern, unknown ones by the entropy of short windows.

Everything runs on Spark's own functions. Positions come from cutting a text at its matches: the
lengths of the pieces between and of the matches themselves add up to each match's offset.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.shared import read_table

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Shortest value of an assignment that counts as a secret.
LEAST_VALUE = 8

WINDOW = 20
#: Character classes of candidate strings: name, pattern, alphabet, and the least entropy in bits of
#: the best window. A window of 20 characters holds 4.32 bits at most. Fewer symbols repeat more often, so
#: each limit lies near the lowest hundredth of random windows over the class's own symbols; for upper case
#: these are the 32 of base32. The mixed class leaves strings of a narrower class to that one.
CLASSES = (
    ("entropy_hex", r"(?<![0-9A-Za-z])(?:[0-9a-f]{20,}|[0-9A-F]{20,})(?![0-9A-Za-z])", "0123456789abcdefABCDEF", 2.9),
    (
        "entropy_mixed",
        r"(?<![0-9A-Za-z+/_-])(?!(?:[0-9a-z]++|[0-9A-Z]++)(?![0-9A-Za-z+/_-]))[0-9A-Za-z+/_-]{20,}",
        "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-",
        3.7,
    ),
    ("entropy_lower", r"(?<![0-9A-Za-z])(?=[0-9a-f]*+[g-z])[0-9a-z]{20,}(?![0-9A-Za-z])", "0123456789abcdefghijklmnopqrstuvwxyz", 3.4),
    ("entropy_upper", r"(?<![0-9A-Za-z])(?=[0-9A-F]*+[G-Z])[0-9A-Z]{20,}(?![0-9A-Za-z])", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 3.3),
)
#: Candidates that are no secrets: without a digit or without a letter, UUIDs, runs of an alphabet, and
#: plain words or numbers joined by separators, in which no letter ever stands next to a digit.
ALLOWED = (
    r"^[^0-9]*$|^[^A-Za-z]*$"
    r"|^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$"
    r"|0123456789|(?i:abcdefghij)"
    r"|^(?=[0-9A-Za-z])(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))"
)
KINDS = ("assign", "access", "hex", *(name for name, *_ in CLASSES))
_SPAN = "struct<start:int,rank:int,finish:int,found:string,value:string>"


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over each element and all before it.

    Each pass reaches twice as far back as the one before, so an array of n elements takes log2(n) passes.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))

    def reach(so_far: Column, k: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(so_far, lambda x, i: combine(x, F.get(so_far, i - back)))

    return F.aggregate(passes, values, reach)


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """The leftmost non-overlapping matches of ``pattern``: offsets, the match and its value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    parts = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("found"), values.alias("value")), 1, F.size(found))
    finishes = _running(F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["found"])), lambda x, before: x + F.coalesce(before, F.lit(0)))
    spans = F.transform(
        F.arrays_zip(parts.alias("part"), finishes.alias("finish")),
        lambda x: F.struct(
            (x["finish"] - F.length(x["part"]["found"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["finish"].alias("finish"),
            x["part"]["found"].alias("found"), x["part"]["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _apart(candidates: Column, known: Column) -> Column:
    """The candidates that overlap none of the known spans.

    In order of start, a span can only touch a known one that reaches furthest among those before it or
    that starts next after it.
    """
    tagged = F.array_sort(
        F.concat(
            F.transform(known, lambda x: F.struct(x["start"].alias("start"), F.lit(0).alias("new"), x.alias("span"))),
            F.transform(candidates, lambda x: F.struct(x["start"].alias("start"), F.lit(1).alias("new"), x.alias("span"))),
        )
    )
    reached = _running(F.transform(tagged, lambda x: F.when(x["new"] == 0, x["span"]["finish"])), F.greatest)
    coming = F.reverse(_running(F.transform(F.reverse(tagged), lambda x: F.when(x["new"] == 0, x["start"])), F.least))
    free = F.filter(
        F.arrays_zip(tagged.alias("x"), reached.alias("reached"), coming.alias("coming")),
        lambda z: (z["x"]["new"] == 1)
        & (F.coalesce(z["reached"], F.lit(0)) <= z["x"]["start"])
        & (F.coalesce(z["coming"], z["x"]["span"]["finish"]) >= z["x"]["span"]["finish"]),
    )
    return F.when(F.size(candidates) > 0, F.transform(free, lambda z: z["x"]["span"])).otherwise(candidates)


def window_entropy(value: Column, alphabet: str) -> Column:
    """Highest Shannon entropy in bits of any ``WINDOW`` neighbouring characters of ``value``.

    Each step takes one character into the window and lets one go, so two counts change, and with
    them the sum of ``c * log2(c)`` from which the entropy follows. Characters outside the alphabet
    count as one more symbol. Strings shorter than the window have entropy 0.
    """
    weights = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    entering = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    leaving = F.concat(F.array_repeat(F.lit(-1), WINDOW), entering)
    moves = F.slice(F.arrays_zip(entering.alias("new"), leaving.alias("old")), 1, F.length(value))
    begin = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
        F.lit(0).alias("seen"),
        F.lit(0.0).alias("total"),
        F.lit(0.0).alias("best"),
    )

    def step(state: Column, move: Column) -> Column:
        new, old, seen = move["new"], move["old"], state["seen"] + 1
        count = F.get(state["counts"], new)
        total = state["total"] + F.get(weights, count + 1) - F.get(weights, count)
        going = F.coalesce(F.get(state["counts"], old) + (old == new).cast("int"), F.lit(0))
        total = total + F.coalesce(F.get(weights, going - 1) - F.get(weights, going), F.lit(0.0))
        counts = F.transform(state["counts"], lambda c, k: c + (k == new).cast("int") - (k == old).cast("int"))
        entropy = F.when(seen >= WINDOW, log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(
            counts.alias("counts"), seen.alias("seen"), total.alias("total"), F.greatest(state["best"], entropy).alias("best")
        )

    return F.aggregate(moves, begin, step, lambda state: state["best"])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["rank"]], x["start"], x["finish"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text: ``doc_id``, counts of the three known kinds, and all spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Spans read
    ``kind:start:end`` in code points with an exclusive end, ordered by start and then by kind.
    ``base_sha256`` digests the spans of the known kinds alone. Strings of high entropy are added
    unless the allow-list covers them or a known kind has found them already. A null text counts as
    empty and has no spans; repeated rows are scanned each; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.filter(_spans(F.col("text"), ASSIGN, "assign", 2), lambda x: F.length(x["value"]) >= LEAST_VALUE).alias("assign"),
        _spans(F.col("text"), ACCESS, "access").alias("access"),
        _spans(F.col("text"), HEX, "hex").alias("hex"),
        *[_spans(F.col("text"), pattern, name).alias(name) for name, pattern, *_ in CLASSES],
    )
    scanned = scanned.withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))

    def hidden(name: str, alphabet: str, least: float) -> Column:
        known = F.concat("base", "entropy_mixed") if name in ("entropy_lower", "entropy_upper") else F.col("base")
        likely = F.filter(name, lambda x: ~x["found"].rlike(ALLOWED))
        return F.filter(_apart(likely, known), lambda x: window_entropy(x["found"], alphabet) >= least)

    limits = {name: (alphabet, least) for name, _, alphabet, least in CLASSES}
    scanned = scanned.withColumn("entropy_mixed", hidden("entropy_mixed", *limits.pop("entropy_mixed")))
    return scanned.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "entropy_mixed", *[hidden(name, *limit) for name, limit in limits.items()]))).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole text of every document."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
