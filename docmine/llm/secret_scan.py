"""Secret scans over text: fixed patterns, plus random-looking strings found by two
character Markov models.

The patterns find assignments (``token = "..."``), access key ids and long hexadecimal
strings. Any other long run of key characters that holds letters and digits is a candidate: one
model knows how characters follow each other in random strings, the other in ordinary words
and identifiers, and a run is reported when the first explains it better by a clear margin.

Everything is a Spark expression. Positions follow from the lengths of the matches and of the
text between them, and count code points; ends are exclusive.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"
          r"|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
KEY_CHARS = "A-Za-z0-9+/_="
ALPHABET = string.ascii_letters + string.digits + "+/_="
CANDIDATE = f"(?<![{KEY_CHARS}])[{KEY_CHARS}]{{20,}}"
KINDS = ("assign", "access", "hex", "random")
# Words that names and paths in code and configuration are made of.
CODE_WORDS = """
account action add address admin agent api app archive array asset async audio auth author backup base batch binary block body buffer build button byte
cache call cancel card cart catalog category change channel char check child class clean click client clone close cloud code collection color column
command comment commit common component config connect console contact container content context control convert copy core count country course create
current customer data database date debug default delete detail device dialog directory display document domain download draft driver edit element email
enable encode engine entry env error event example exchange execute export external factory feature field file filter find first folder font form format
frame function game gateway generate get global graph group handler hash header height help history home host image import index info init inner input
insert instance integer internal invoice is item java job join json key label language last layout length level library limit line link list load local
location lock log login main manager map market match media member memory menu merge message meta method mobile mode model module monitor month
name network news next node note notice number object offer office open option order output owner package page panel parent parse partner password path
payment permission person phone photo plugin policy pool port position post preview price print private process product profile project property
provider public query queue range read record redirect region register release remote remove render report request reset resource response result
return review role root route rule run sales sample save schedule schema scope script search section secure select send server service session set
setting share shop show site size sort source span start state static status step stock storage store stream string style submit summary support
switch sync system tab table tag target task team template test text theme thread time title token tool top total trace track transaction transfer tree
type unit update upload url user util valid value vector version video view visit wait web week widget width window word work worker write xml year zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """``ratios`` holds, row by row, the log-likelihood ratio of each character of ``ALPHABET``
    after each other, random over ordinary. A run is random when its mean ratio reaches ``margin``."""

    ratios: tuple[float, ...]
    margin: float = 1.0


def train(samples: DataFrame, false_alarms: float = 0.002) -> RandomnessModel:
    """Fit both Markov models on labelled rows of ``value string, is_random boolean``.

    A tenth of the samples is held out, and the margin is set so that no more than the share ``false_alarms`` of the ordinary ones among
    them, as far as they are candidates at all, would be reported. Only pairs of ``ALPHABET`` count; null values and labels are left out.
    Without any sample all ratios are 0 and nothing is reported. The driver gets one count per label and pair.
    """
    held_out = F.pmod(F.xxhash64("value"), F.lit(10)) == 0
    ratios = _ratios(samples.where(~held_out))
    ordinary = samples.where(held_out & ~F.col("is_random") & F.rlike("value", F.lit(f"^[{KEY_CHARS}]{{20,}}$")))
    worst = ordinary.agg(F.percentile(_randomness(F.col("value"), ratios), F.lit(1 - false_alarms))).first()[0]
    return RandomnessModel(ratios, 0.5 if worst is None else max(worst, 0.05))


def _ratios(samples: DataFrame) -> tuple[float, ...]:
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substr("value", i, F.lit(2)))
    rows = (samples.where("length(value) > 1 AND is_random IS NOT NULL")
            .select("is_random", F.explode(pairs).alias("pair"))
            .where(F.rlike("pair", F.lit(f"^[{KEY_CHARS}]{{2}}$"))).groupBy("is_random", "pair").count().collect())
    counts = {(r["is_random"], r["pair"]): r["count"] for r in rows}
    totals: Counter = Counter()
    for (label, pair), n in counts.items():
        totals[label, pair[0]] += n

    def log_prob(label: bool, a: str, b: str) -> float:
        return math.log((counts.get((label, a + b), 0) + 0.5) / (totals[label, a] + 0.5 * len(ALPHABET)))

    return tuple(log_prob(True, a, b) - log_prob(False, a, b) for a in ALPHABET for b in ALPHABET)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _randomness(run: Column, ratios: tuple[float, ...]) -> Column:
    """The mean log-likelihood ratio over the pairs of a run of key characters."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(run, ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c))
    return _let(codes, lambda codes: F.aggregate(
        F.sequence(F.lit(1), F.size(codes) - 1), F.lit(0.0),
        lambda total, i: total + F.element_at(
            table, (F.element_at(codes, i) - 1) * len(ALPHABET) + F.element_at(codes, i + 1))) / (F.size(codes) - 1))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")


def _spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column]) -> Column:
    """Leftmost matches of ``pattern`` that pass ``keep``, as ``start, rank, end, kind``."""
    length = lambda parts, n: F.aggregate(F.slice(parts, 1, n), F.lit(0), lambda total, part: total + F.length(part))
    rank = KINDS.index(kind)

    def place(m: Column) -> Column:
        kept = F.filter(F.sequence(F.lit(1), F.size(m["found"])), lambda i: keep(F.element_at(m["found"], i)))
        return F.transform(kept, lambda i: _let(
            length(m["gaps"], i) + length(m["found"], i - 1),
            lambda start: F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                                   (start + F.length(F.element_at(m["found"], i))).alias("end"),
                                   F.lit(kind).alias("kind"))))

    matches = F.struct(F.split(text, pattern, -1).alias("gaps"),
                       F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return _let(matches, lambda m: F.when(F.size(m["found"]) > 0, place(m)).otherwise(_no_spans()))


def find_secrets(text: Column, model: RandomnessModel) -> Column:
    """All spans of one text, by start and then kind, as an array of ``start, rank, end, kind``.

    ``random`` spans never touch a span of the fixed patterns. Null and empty texts have
    none. The result depends on the text alone.
    """
    lower = F.lower(text)
    named = F.contains(lower, F.lit("passw")) | F.contains(lower, F.lit("secret")) | F.contains(
        lower, F.lit("token")) | F.contains(lower, F.lit("api"))
    assign = F.when(named, _spans(text, ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 8))
    access = F.when(F.contains(text, F.lit("AKIA")), _spans(text, ACCESS, "access", lambda m: F.length(m) >= 16))
    hexes = F.when(F.rlike(text, F.lit(HEX)), _spans(text, HEX, "hex", lambda m: F.lit(True)))
    base = F.concat(*[F.coalesce(x, _no_spans()) for x in (assign, access, hexes)])

    def random(run: Column) -> Column:
        mixed = F.rlike(run, F.lit("[0-9]")) & F.rlike(run, F.lit("[A-Za-z]"))
        return F.when(mixed, _randomness(run, model.ratios) >= model.margin).otherwise(False)

    def with_runs(base: Column) -> Column:
        # what the fixed patterns cover is blank here, so the rest of a run is judged by itself
        rest = redact(text, base, lambda length: F.repeat(F.lit(" "), length))
        return F.concat(base, _let(rest, lambda rest: _spans(rest, CANDIDATE, "random", random)))

    found = _let(F.array_sort(base), lambda base: F.when(F.rlike(text, F.lit(CANDIDATE)), with_runs(base)).otherwise(base))
    return F.coalesce(F.array_sort(found), _no_spans())


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: Callable[[Column], Column] = lambda length: F.lit("[SECRET]")) -> Column:
    """``text`` with each span replaced by the mark for its length; of spans that overlap, later ones only count where they are longer."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    merge = lambda done, s: F.struct(
        F.when(s["start"] >= done["at"], F.concat(
            done["out"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), mark(s["end"] - s["start"])))
        .otherwise(done["out"]).alias("out"), F.greatest(done["at"], s["end"]).alias("at"))
    finish = lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, merge, finish)).otherwise(text)


def samples_from(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", sample_texts: int = 1000) -> DataFrame:
    """Labelled rows for ``train`` from about ``sample_texts`` documents, chosen by a hash.

    Ordinary: names and paths joined from words of the documents and words of code, in the usual spellings, with numbers behind or
    before some. Random: digests of the document ids, written in hexadecimal, base 64 and letters with digits.
    """
    share = sample_texts / max(docs.count(), 1)
    chosen = (docs.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30))
              .select(F.col(id_col).cast("string").alias("id"), F.slice(F.regexp_extract_all(
                  F.col(text_col), F.lit(r"(?<![A-Za-z0-9])[A-Za-z]{2,}(?![A-Za-z0-9])"), F.lit(0)), 1, 100).alias("words")))
    code = F.array(*[F.lit(w) for w in CODE_WORDS])
    drawn = lambda i, salt: F.element_at(code, (F.pmod(F.xxhash64("id", i, F.lit(salt)), F.lit(len(CODE_WORDS))) + 1).cast("int"))

    def names(a: Column, b: Column, c: Column, d: Column, i: Column) -> Column:
        number = F.pmod(F.xxhash64("id", i), F.lit(1000)).cast("string")
        camel = F.concat(*[F.initcap(w) for w in (a, b, c, d)])
        lower = [F.lower(w) for w in (a, b, c, d)]
        dated = F.concat(F.lit("/20"), F.lpad((i % 30).cast("string"), 2, "0"), F.lit("/"), F.lpad((i % 12 + 1).cast("string"), 2, "0"))
        return F.array(F.concat(camel, number), F.concat(F.lower(a), F.substring(camel, F.length(a) + 1, 99)), F.concat_ws("_", *lower, number),
                       F.upper(F.concat_ws("_", *lower, number)), F.concat_ws("/", dated, *lower[:3]), F.concat_ws("/", F.lit(""), *lower, number))

    of_code = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: names(*[drawn(i, k) for k in range(4)], i)))
    word = lambda i, k: F.element_at("words", i * 4 - k)
    of_text = F.when(F.size("words") >= 4, F.flatten(F.transform(
        F.sequence(F.lit(1), F.least(F.floor(F.size("words") / 4), F.lit(12)).cast("int")), lambda i: names(*[word(i, k) for k in range(4)], i))))
    ordinary = chosen.select(F.explode(F.concat("words", of_code, F.coalesce(of_text, F.array().cast("array<string>")))).alias("value"))
    digest = lambda salt: F.sha2(F.concat("id", F.lit(salt)), 256)
    random = chosen.select(F.explode(F.array(
        digest("a"), *[F.base64(F.unhex(digest(s))) for s in "bcdef"],
        *[F.regexp_replace(F.base64(F.unhex(digest(s))), "[+/=]", "") for s in "ghijk"])).alias("value"))
    return ordinary.withColumn("is_random", F.lit(False)).union(random.withColumn("is_random", F.lit(True)))
