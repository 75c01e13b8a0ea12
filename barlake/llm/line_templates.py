"""Drop lines and sentences that repeat across documents, with DataFrame functions only.

Each line is cut after its sentences, so that a passage is found wherever in a line it begins or ends.
A sentence of few tokens is taken together with the next one, and what is left at the end of a line is
dropped only if it repeats together with the piece before it.

These pieces are sorted into a tree of fixed depth, as log parsers do: first by their number of tokens,
then by their leading tokens, with tokens that hold a digit generalised to ``*``. Only pieces whose leaf
several documents reach are looked at any further. The tokens after the leading ones are cut into five
parts, and two pieces of a leaf follow one template if they agree on at least four of these; what differs
in the fifth is a variable field. Pieces too short for five parts have to agree on all tokens, and where
most tokens are numbers these are compared as they are, so that rows of a table stay apart.

A piece is dropped if a document with a smaller ``doc_id`` has the same one, or has one that follows the
same template and stays itself. So each piece that is dropped is kept once, up to its variable field.

Equal pieces are one row from the start of the search for templates, however often they occur, and of a
template only its first piece is passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.tables import scratch, written

#: Shorter pieces say too little to be a template and always stay.
MIN_TOKENS = 6
#: Leading tokens that pieces of one leaf share.
DEPTH = 3
#: Parts of the other tokens, of which one may differ.
PARTS = 5

#: The end of a sentence, with closing quotes and brackets, before a blank or the end of the line.
_STOP = r"""[.!?\u2026]["')\]\u00bb\u201c\u201d\u2019]*+(?=\s|$)"""


def _pieces(line: Column, min_tokens: int) -> Column:
    """The line cut after each sentence that ends at least ``min_tokens`` tokens after the last cut."""
    piece = rf"\s*+(?:\S++\s++){{{min_tokens - 1}}}+(?:[^.!?\u2026]++|(?!{_STOP})[.!?\u2026])*+(?:{_STOP}\s*+|$)"
    return F.regexp_extract_all(line, F.lit(rf"(?s){piece}|.+"), F.lit(0))


def _tokens(text: Column) -> Column:
    """The text with single blanks between its tokens."""
    odd = [F.contains(text, F.lit(blanks)) for blanks in ("  ", "\t", "\r")]  # most lines have none, which is quick to see
    return F.trim(F.when(odd[0] | odd[1] | odd[2], F.regexp_replace(text, r"[\t\r ]+", " ")).otherwise(text))


def _long(text: Column, min_tokens: int) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1 >= min_tokens


def _generalised(line: Column, depth: int) -> Column:
    """The piece's tokens, each that holds a digit as ``*`` unless these are most of those after the leading ones."""
    plain = F.split(line, " ")
    tokens = F.split(F.regexp_replace(line, r"[^ 0-9]*[0-9][^ ]*", "*"), " ")
    fields = F.size(F.filter(F.slice(tokens, depth + 1, F.size(tokens)), lambda t: t == "*"))
    return F.when(~line.rlike("[0-9]") | (2 * fields > F.size(tokens) - depth), plain).otherwise(tokens)


def _templates(tokens: Column, depth: int) -> Column:
    """Hashes of the tokens without one part each, or of all tokens if there are too few for parts."""
    n = F.size(tokens)
    edge = [F.lit(depth) + F.floor((n - depth) * k / PARTS).cast("int") for k in range(PARTS + 1)]
    without = [F.xxhash64(n, F.lit(k), F.slice(tokens, 1, edge[k]), F.slice(tokens, edge[k + 1] + 1, n)) for k in range(PARTS)]
    return F.when(n < depth + PARTS, F.array(F.xxhash64(n, tokens))).otherwise(F.array(*without))


def leaves(docs: DataFrame, min_tokens: int = MIN_TOKENS, depth: int = DEPTH) -> DataFrame:
    """``doc_id, place, leaf, content`` for each piece of a line; ``leaf`` is null for fewer than ``min_tokens`` tokens."""
    # The outer forms leave out a filter on each array's size, which would compute the arrays once more.
    lines = docs.filter("doc_id is not null").select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line", "content"))
    lines = lines.select("doc_id", "line", _pieces(F.col("content"), min_tokens).alias("pieces"))
    n, last = F.size("pieces"), F.element_at("pieces", -1)
    joined = F.concat(F.slice("pieces", 1, n - 1), F.array(F.concat(F.get("pieces", n - 2), last)))
    compared = F.when((n > 1) & ~_long(_tokens(last), min_tokens), joined).otherwise(F.col("pieces"))
    pieces = lines.select("doc_id", "line", F.posexplode_outer(F.transform(compared, _tokens)).alias("piece", "content"))
    content = F.col("content")
    opening = F.substring_index(content, " ", depth)
    plain = F.translate(opening, "0123456789", "") == opening
    opening = F.when(plain, opening).otherwise(F.regexp_replace(opening, "[^ 0-9]*[0-9][^ ]*", "*"))
    n_tokens = F.length(content) - F.length(F.replace(content, F.lit(" "))) + 1
    leaf = F.when(n_tokens >= min_tokens, F.xxhash64(n_tokens, opening))  # a filter would count the tokens once more
    return pieces.select("doc_id", _place(F.col("line"), F.col("piece")).alias("place"), leaf.alias("leaf"), "content")


def _place(line: Column, piece: Column) -> Column:
    """Both numbers in one, which is quick to look up in an array."""
    return F.shiftleft(line.cast("bigint"), 32) + piece


def repeated_pieces(docs: DataFrame, min_tokens: int = MIN_TOKENS, depth: int = DEPTH) -> DataFrame:
    """``doc_id, pieces``: what to drop from each document that has any, as ``_place`` has them."""
    with scratch(docs.sparkSession, "repeated-lines") as write:
        pieces = write(leaves(docs, min_tokens, depth), "line-pieces", "zstd").filter("leaf is not null")
        reached = pieces.groupBy("leaf").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        shared = write(reached.filter("first < last").select("leaf"), "shared-leaves")
        close = pieces.join(shared, "leaf").select("doc_id", "place", _generalised(F.col("content"), depth).alias("tokens"))
        close = write(close.select("doc_id", "place", F.xxhash64("tokens").alias("text"), _templates(F.col("tokens"), depth).alias("templates")), "close-pieces")

        texts = close.groupBy("text").agg(F.min("doc_id").alias("home"), F.first("templates").alias("templates"))
        texts = write(texts, "line-texts")
        followed = texts.select("text", "home", F.explode("templates").alias("template"))
        firsts = followed.groupBy("template").agg(F.min(F.struct("home", "text")).alias("first"), F.count("*").alias("n")).filter("n > 1")
        firsts = write(firsts.select("template", "first.home", "first.text"), "first-texts")
        # A text stays if it comes first in all templates that it shares with others.
        own = F.col("text") == F.col("first_text")
        ranked = followed.join(firsts.select("template", F.col("text").alias("first_text"), F.col("home").alias("first_home")), "template")
        later = ranked.filter(~own).select("text").distinct()
        staying = firsts.join(later, "text", "left_anti").select("template", F.col("home").alias("first_home"))
        covered = followed.join(staying, "template").filter("home > first_home").select("text").distinct()
        again = close.select("doc_id", "place", "text").join(texts.select("text", "home"), "text")
        again = again.join(covered.withColumn("covered", F.lit(True)), "text", "left").filter("doc_id > home or covered")
        return written(again.groupBy("doc_id").agg(F.collect_set("place").alias("pieces")), "repeated-pieces")


def _cleaned(docs: DataFrame, min_tokens: int, depth: int) -> tuple[DataFrame, list[Column]]:
    """``docs`` with the arrays ``__pieces`` and ``__lines`` of what to drop and where, and its columns with the text cleaned.

    Both arrays are null for most documents.
    """
    found = repeated_pieces(docs, min_tokens, depth).select(F.col("doc_id").alias("__id"), F.col("pieces").alias("__pieces"))
    found = found.withColumn("__lines", F.array_distinct(F.transform("__pieces", lambda p: F.shiftright(p, 32).cast("int"))))
    joined = docs.join(found, F.col("doc_id") == F.col("__id"), "left")

    def left(line: Column, i: Column) -> Column:
        """The line less its repeated pieces, null if nothing else is in it."""
        pieces = _pieces(line, min_tokens)
        kept = F.array_join(F.filter(pieces, lambda _, k: ~F.array_contains("__pieces", _place(i, k))), "")
        return F.nullif(F.rtrim(kept), F.lit(""))

    def cleaned(line: Column, i: Column) -> Column:
        return F.when(F.array_contains("__lines", i), left(line, i)).otherwise(line)

    text = F.when(F.col("__pieces").isNull(), F.col("text")).otherwise(F.array_join(F.transform(F.split("text", "\n"), cleaned), "\n"))
    return joined, [text.alias("text") if c == "text" else F.col(c) for c in docs.columns]


def drop_repeated_lines(docs: DataFrame, min_tokens: int = MIN_TOKENS, depth: int = DEPTH) -> DataFrame:
    """``docs`` with ``text`` less what repeats, and beside its columns ``dropped_lines``: the lines that lost text.

    Documents without such lines, null texts included, stay as they are, with an empty array. Rows that
    share a ``doc_id`` are taken as one document: a line between them is no repetition, and what is
    dropped from one is dropped from all, by its place. Rows without a ``doc_id`` stay as they are.
    """
    joined, columns = _cleaned(docs, min_tokens, depth)
    dropped = F.array_sort(F.coalesce("__lines", F.array().cast("array<int>")))
    return joined.select(*columns, dropped.alias("dropped_lines"))


def keep_first_lines(docs: DataFrame, min_tokens: int = MIN_TOKENS, depth: int = DEPTH) -> DataFrame:
    """``docs`` less what repeats in them, and less the documents of which nothing else is left."""
    joined, columns = _cleaned(docs, min_tokens, depth)
    left = joined.select(*columns, F.col("__pieces").isNotNull().alias("__cut"))
    return left.filter(~F.col("__cut") | F.coalesce(F.col("text").rlike(r"\S"), F.lit(True))).select(docs.columns)
