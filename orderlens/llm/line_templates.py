"""Drop lines that recur across documents, word for word or by template, as menus and notices do.

Lines are parsed by a tree of fixed depth, as for logs: the number of tokens comes first, then
the leading tokens. Tokens with digits or without letters count as variable fields everywhere.
The tokens after the leading ones are cut into four parts, and a line follows four templates,
each of which leaves one part open. So lines that differ in one part, or only in variable fields,
share a template, and templates are counted by grouping instead of comparing lines. Short lines
have one template, which leaves nothing open. Templates need fixed words for more than half of
their tokens: rows of numbers or dates are data, and only compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

FIELD = "<*>"
PARTS = 4


def with_templates(lines: DataFrame, leading: int = 3, min_tokens: int = 6) -> DataFrame:
    """``lines(line, ...)`` with ``templates``, hashes of the line's templates that have enough fixed words.

    Lines of fewer than ``min_tokens`` tokens have one template at most. What is used more than
    once is a column of its own, so that it is computed once.
    """
    masked = F.regexp_replace("line", r"(?<!\S)(?:[^\s\d]*+\d\S*|[^\s\p{L}]++(?!\S))", FIELD)
    tokens, size = F.col("tokens"), F.size("tokens")
    cuts = [F.lit(leading) + F.floor((size - leading) * i / PARTS).cast("int") for i in range(PARTS + 1)]
    parts = [F.slice(tokens, a + 1, F.greatest(b - a, F.lit(0))) for a, b in zip(cuts, cuts[1:])]

    def fixed(some: Column) -> Column:
        return F.size(F.array_remove(some, FIELD))

    hashed = lines.select("*", F.split(masked, " ").alias("tokens")).select(
        *lines.columns, size.alias("size"), fixed(tokens).alias("fixed"),
        F.xxhash64(size, F.slice(tokens, 1, leading)).alias("lead"),
        *[F.xxhash64(part).alias(f"hash_{i}") for i, part in enumerate(parts)],
        *[fixed(part).alias(f"fixed_{i}") for i, part in enumerate(parts)])
    open_parts = [F.when(F.expr(f"size >= {min_tokens} and 2 * (fixed - fixed_{free}) > size"), F.xxhash64(
        "lead", F.lit(free), *[f"hash_{i}" for i in range(PARTS) if i != free])) for free in range(PARTS)]
    whole = F.when(F.expr(f"size < {min_tokens} and 2 * fixed > size"), F.xxhash64(
        "lead", F.lit(PARTS), *[f"hash_{i}" for i in range(PARTS)]))
    return hashed.select(*lines.columns, F.array(*open_parts, whole).alias("templates"))


def drop_template_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 120, short_chars: int = 40) -> DataFrame:
    """``docs(doc_id, text, ...)`` without recurring lines; all rows and columns stay.

    A line recurs if two documents hold it word for word, or ``min_docs`` hold lines of one of its
    templates. The shorter a line, the more documents it takes: as many as bring its length to
    ``min_chars`` in all. In a large table that happens to any ordinary line of a word or two, so lines
    of up to ``short_chars`` only recur if most of them stand where notices do: among the first or last
    eighth of their text's lines, two at least. Recurring lines stay in the document with the smallest
    id and go from all others. Lines without letters are layout or numbers, which coincide by chance:
    they only go where half of ``min_chars`` is the same word for word. Null and empty texts stay as
    they are; repeated rows are treated alike and count as one document; rows with a null id can lose
    lines but never count as a document that holds them.
    """
    lines = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.split("text", "\n").alias("lines")).select(
        "doc_id", "text_key", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("at", "line"))
    ends = F.greatest(F.lit(2), F.floor(F.col("n_lines") / 8))
    at_end = (F.col("at") < ends) | (F.col("at") >= F.col("n_lines") - ends)
    words = F.trim(F.regexp_replace("line", r"\s+", " "))
    lines = lines.where(F.col("line").rlike(r"\p{L}") | (2 * F.length(words) >= min_chars))
    placed = at_end | (F.length(words) > short_chars)
    lines = with_templates(lines.select("doc_id", "text_key", "at", placed.alias("placed"), words.alias("line")))
    keys = stored(lines.select("doc_id", "text_key", "at", "placed", F.ceil(min_chars / F.length("line")).cast("int").alias("by_length"),
                               F.concat(F.array(F.xxhash64(F.lit("line"), "line")), "templates").alias("keys")), "line_keys")
    keys = keys.select("doc_id", "text_key", "at", "placed", "by_length", F.posexplode("keys").alias("kind", "key")).where("key is not null")
    keys = keys.select("doc_id", "text_key", "at", "placed", "key", F.greatest(
        "by_length", F.when(F.col("kind") == 0, 2).otherwise(min_docs)).alias("needed"))
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .where("first_id != last_id").select("key", "first_id"))
    found = stored(keys.join(shared, "key"), "shared_lines")
    held = found.groupBy("key", "doc_id").agg(F.max("placed").alias("placed")).groupBy("key").agg(
        F.count("doc_id").alias("n_docs"), F.count_if("placed").alias("n_placed"))
    held = stored(held.where("2 * n_placed > n_docs"), "recurring")
    dropped = (found.join(held.select("key", "n_docs"), "key").where("n_docs >= needed and not doc_id <=> first_id")
               .groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
               .agg(F.collect_set("at").alias("dropped")))
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("of_id"))
                     & (F.xxhash64("row.text") == F.col("of_key")), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, at: ~F.array_contains("dropped", at)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
