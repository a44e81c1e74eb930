"""Secret scanning that links the parts of a credential.

Some strings give themselves away: an assignment to a name such as
``password``, an access key id, a long hexadecimal number. Others could be
anything until their counterpart stands nearby. Such weak candidates are
joined with access identifiers and endpoints by their position in the text,
and reported only where the parts complete each other.

Everything here is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import text_or_empty
from churnwise.session import materialize

#: Kinds of spans in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
#: Weak parts: a long run of letters and digits, an account or key name with
#: its value, and a network address.
#: A run of one plain word after another, such as a path, and one without digits or
#: without letters are no secrets.
_RUN, _WORD = "[A-Za-z0-9+/_-]", "[A-Za-z][a-z]{2,}"
WEAK_SECRET = (f"(?<!{_RUN})(?={_RUN}*[0-9])(?={_RUN}*[A-Za-z])(?!{_RUN}*?(?<![A-Za-z0-9+]){_WORD}[/_-]{_WORD}(?![A-Za-z0-9+]))"
               f"{_RUN}{{32,}}={{0,2}}")
IDENTIFIER = r"""(?i:client_?id|access_?key_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})"""
ENDPOINT = r"""[a-z][a-z0-9+]*://[^\s"'<>]+"""

_SPANS = "array<struct<start:int,kind:int,end:int>>"


#: Matches that are numbered at a time, so that long lists are not copied for each.
_BLOCK = 256


def _spans(text: Column, pattern: str, kind: str, needs: Column, group: int = 0, least: int = 0) -> Column:
    """Start, kind and end of each leftmost match, in code points, whose
    ``group`` has at least ``least`` characters; looked for only in texts for
    which ``needs`` holds. Positions come from the lengths between matches."""
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length).alias("part"))
    nothing = F.array().cast(_SPANS)

    def length(match: Column) -> Column:
        return match["gap"] + F.coalesce(match["size"], F.lit(0))  # no match follows the last gap

    def step(done: Column, match: Column) -> Column:
        end = done["at"] + length(match)
        span = F.array(F.struct((done["at"] + match["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["part"] >= least, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    def number(matches: Column, at: Column) -> Column:
        return F.aggregate(matches, F.struct(at.alias("at"), nothing.alias("spans")), step, lambda done: done["spans"])

    def in_blocks(matches: Column) -> Column:
        """Where each block starts, then the blocks by themselves."""
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / _BLOCK).cast("int")),
                             lambda i: F.slice(matches, i * _BLOCK + 1, F.lit(_BLOCK)))
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

        def place(done: Column, block: Column) -> Column:
            size = F.aggregate(block, F.lit(0), lambda total, match: total + length(match))
            return F.struct((done["at"] + size).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts"))

        placed = F.arrays_zip(blocks.alias("block"), F.aggregate(blocks, first, place, lambda done: done["starts"]).alias("start"))
        return F.flatten(F.transform(placed, lambda p: number(p["block"], p["start"])))

    # Held in an array of one, so that the matches are looked for once.
    spans = F.transform(F.array(found), lambda m: F.when(F.size(m) <= _BLOCK, number(m, F.lit(0))).otherwise(in_blocks(m)))[0]
    return F.when(needs, spans).otherwise(nothing)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def _near(a: Column, b: Column, scope: int) -> Column:
    """Whether at most ``scope`` characters lie between two spans."""
    return F.greatest(a["start"], b["start"]) - F.least(a["end"], b["end"]) <= scope


def find_credentials(docs: DataFrame, scope: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the number of matches of each certain
    kind, ``base_sha256`` over their spans and ``spans``, all spans found.

    A weak secret is reported if at most ``scope`` characters lie between it and
    an access identifier. Identifiers and endpoints within that distance of a
    certain or reported secret are reported too. A null text counts as empty; repeated
    rows are all reported; other columns are not read.
    """
    text = F.col("text")
    assigns = text.contains("=") | text.contains(":")
    scanned = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        _spans(text, ASSIGN, "assign", assigns, group=2, least=6).alias("assign"),
        _spans(text, ACCESS, "access", text.contains("AKIA"), least=20).alias("access"),
        _spans(text, HEX, "hex", text.rlike(HEX)).alias("hex"),
        _spans(text, WEAK_SECRET, "secret", text.rlike(WEAK_SECRET)).alias("secret"),
        _spans(text, IDENTIFIER, "identifier", assigns).alias("identifier"),
        _spans(text, ENDPOINT, "endpoint", text.contains("://")).alias("endpoint"))
    scanned = materialize(scanned.withColumn("base", F.array_sort(F.concat("assign", "access", "hex"))))

    # What is certain already needs no counterpart, but its counterparts are looked for.
    parts = scanned.withColumns({"secret": F.concat("assign", "hex", "secret"), "identifier": F.concat("access", "identifier")})
    parts = parts.where((F.size("secret") > 0) & (F.size("identifier") + F.size("endpoint") > 0)).select(
        "doc_id", "text_hash", "base", "secret", "identifier", "endpoint").distinct()  # repeated rows hold the same parts

    def stretches(span: Column, around: int) -> Column:
        """The stretches of ``scope`` characters that a span and ``around`` more on either side reach."""
        return F.explode(F.sequence(F.floor((span["start"] - around) / scope), F.floor((span["end"] + around) / scope)))

    def placed(column: str, around: int = 0) -> DataFrame:
        """A row per part and stretch that it can meet others in."""
        rows = parts.select("doc_id", "text_hash", F.explode(column).alias(column))
        return rows.withColumn("stretch", stretches(F.col(column), around))

    def same_place(a: DataFrame, b: DataFrame) -> Column:
        return (a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"]) & (a["stretch"] == b["stretch"]))

    secrets, identifiers, endpoints, base = placed("secret", scope), placed("identifier"), placed("endpoint"), placed("base")
    # A weak secret that overlaps a certain one is not another.
    weak, overlaps = F.col("secret")["kind"] == KINDS.index("secret"), _near(F.col("secret"), F.col("base"), -1)
    same = secrets.select("doc_id", "text_hash", "secret", "stretch").where(weak)
    taken = same.join(base, same_place(same, base) & overlaps).select(same["doc_id"], same["text_hash"], "secret").distinct().toDF("d", "t", "s")
    secrets = secrets.join(taken, secrets["doc_id"].eqNullSafe(taken["d"]) & (secrets["text_hash"] == taken["t"]) & (
        secrets["secret"] == taken["s"]), "left_anti")
    pairs = secrets.join(identifiers, same_place(secrets, identifiers) & _near(F.col("secret"), F.col("identifier"), scope))
    pairs = pairs.select(secrets["doc_id"], secrets["text_hash"], "secret", "identifier")
    certain = parts.select("doc_id", "text_hash", F.explode(
        F.filter("secret", lambda s: s["kind"] != KINDS.index("secret"))).alias("secret"))
    linked = pairs.select("doc_id", "text_hash", "secret").unionByName(certain).distinct().withColumn(
        "stretch", stretches(F.col("secret"), scope))
    served = linked.join(endpoints, same_place(linked, endpoints) & _near(F.col("secret"), F.col("endpoint"), scope))
    added = (pairs.select("doc_id", "text_hash", F.explode(F.array("secret", "identifier")).alias("span"))
             .unionByName(served.select(linked["doc_id"], linked["text_hash"], F.col("endpoint").alias("span")))
             .where(F.col("span")["kind"] >= KINDS.index("secret"))
             .groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("added")).toDF("in_doc", "in_text", "added"))
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(_SPANS))))
    return scanned.join(added, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text")), "left").select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(every).alias("spans"))
