"""Token counts: the exact histogram of encoded document lengths, and what follows from it.

Documents are encoded once. Suffix sums over the histogram then answer, for every context limit,
how many documents are longer and how many tokens remain after cutting, without the documents.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseclock.llm.mixing import running_start
from caseclock.llm.storage import stored

#: Pattern by which the rank files' vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters encoded at a time; longer texts are cut before a space that follows a letter or digit.
PIECE = 100_000

#: Runs of white space that the split pattern cannot match without a deep stack.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

#: Context limits are grouped into so many lengths per chunk when summing.
CHUNK_LENGTHS = 4096


def load_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN):
    """The byte-pair encoding of a rank file's content, for pieces that `pattern` matches."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cuts a long text where the split pattern always cuts too, so token counts add up.

    A place is safe where a single space stands between two letters or digits. A text without such
    a place stays whole.
    """
    begin = 0
    while len(text) - begin > size:
        at = begin + size
        while at < len(text) - 1 and not (text[at] == " " and text[at - 1].isalnum() and text[at + 1].isalnum()):
            at += 1
        if at >= len(text) - 1:
            break
        yield text[begin:at]
        begin = at
    yield text[begin:]


def token_count(encoding, unsplit, text: str) -> int:
    """Tokens of the whole text; `unsplit` is the same encoding with a pattern that matches everything.

    The split pattern makes one piece of a run of white space, less its last character where text follows;
    long runs are found without it and encoded as that piece.
    """
    total, begin = 0, 0
    for blanks in LONG_BLANKS.finditer(text):
        end = blanks.end() - (blanks.end() < len(text))
        total += sum(len(encoding.encode_ordinary(x)) for x in pieces(text[begin:blanks.start()]))
        total += len(unsplit.encode_ordinary(text[blanks.start():end]))
        begin = end
    return total + sum(len(encoding.encode_ordinary(x)) for x in pieces(text[begin:]))


def encoded_lengths(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """Column `length` for every row: the tokens of the whole text, 0 for null or empty texts.

    `ranks_path` is a rank file that the driver can read; by default the 50k byte-level
    vocabulary in the folder that TOKENIZER_DIR names. Its content, not its path, goes to the tasks.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, unsplit = load_encoding(content.value), load_encoding(content.value, r"[\s\S]+")
        for batch in batches:
            counts = [token_count(encoding, unsplit, v.as_py() or "") for v in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(counts, np.int64))], ["length"])

    return docs.select(text).mapInArrow(encode, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Exact counts and suffix sums: one row per encoded length that occurs.

    Columns: length, n_docs, docs_before and tokens_before (documents of smaller length and their
    tokens), n_longer (longer documents), truncated_tokens (tokens left when every document is cut
    to `length`), total_docs, total_tokens. An empty table gives no rows; null lengths are ignored.
    """
    found = stored(lengths.where("length is not null").groupBy("length").agg(F.count("*").alias("n_docs")), "lengths")
    counts = (found
              .withColumns({"_t_all": F.lit(0), "_t_chunk": F.floor(F.col("length") / CHUNK_LENGTHS),
                            "_t_tokens": F.col("length") * F.col("n_docs")}))
    sums = running_start(counts, "_t_all", "_t_chunk", ["length"], "n_docs", "docs_before")
    sums = running_start(sums, "_t_all", "_t_chunk", ["length"], "_t_tokens", "tokens_before")
    totals = counts.agg(F.sum("n_docs").alias("total_docs"), F.sum("_t_tokens").alias("total_tokens"))
    one = totals.select(F.struct("total_docs", "total_tokens")).scalar()
    longer = F.col("total_docs") - F.col("docs_before") - F.col("n_docs")
    return (sums.withColumn("_t_total", one)
            .withColumns({"total_docs": F.col("_t_total.total_docs"), "total_tokens": F.col("_t_total.total_tokens")})
            .select("length", "n_docs", "docs_before", "tokens_before", longer.alias("n_longer"),
                    (F.col("tokens_before") + F.col("length") * (F.col("n_docs") + longer)).alias("truncated_tokens"),
                    "total_docs", "total_tokens"))


def totals_at(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: documents within it, longer ones, and tokens after cutting to it."""
    inside = F.col("length") <= limit
    return histogram.agg(
        F.coalesce(F.sum(F.when(inside, F.col("n_docs"))), F.lit(0)).alias("docs_within"),
        F.coalesce(F.sum(F.when(~inside, F.col("n_docs"))), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(F.col("n_docs") * F.least(F.col("length"), F.lit(limit))), F.lit(0)).alias("truncated_tokens"))


def length_quantile(histogram: DataFrame, q: float) -> DataFrame:
    """The smallest length that at least the share `q` of the documents does not exceed."""
    return histogram.where(F.col("docs_before") + F.col("n_docs") >= q * F.col("total_docs")).agg(F.min("length").alias("length"))
