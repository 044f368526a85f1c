"""Count the tokens of each document in flat token files.

Such a file holds token ids of a fixed width one after the other, with an
end-of-document id behind each document and no index.  Tasks search blocks of a
file for that id with numpy.  A block knows the lengths of the documents that end
in it, except for what the first of them has in earlier blocks; a running sum of
ends over the blocks gives every piece its document number, and pieces of one
document add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcheck.llm.files import block_frame, open_file
from fieldcheck.portable import ship_by_value
from fieldcheck.session import scratch_path

ship_by_value(__name__)

BLOCK_TOKENS = 4 << 20
PIECES = "file string, start bigint, piece int, n_tokens bigint, ends int"


def block_pieces(ids: np.ndarray, end_id: int) -> np.ndarray:
    """Tokens before the first end, between ends, and behind the last one."""
    ends = np.flatnonzero(ids == end_id)
    return np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1


def write_token_files(df: DataFrame, path: str, ids: str, shard: str, end_id: int) -> None:
    """Write packed 16-bit ids into one flat file or more per value of ``shard``, in the order of the rows.

    Spark's text writer puts the end-of-document id behind each row as its line
    separator.
    """
    separator = end_id.to_bytes(2, "little").decode("latin-1")
    rows = df.select(df[shard].alias("shard"), df[ids].cast("string").alias("ids"))
    rows.write.partitionBy("shard").option("encoding", "ISO-8859-1").option("lineSep", separator).text(path)


def count_document_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``document`` (from 0 within the file) and ``n_tokens`` of every document below ``path``.

    Tokens behind the last end of a file count as one more document.  Empty
    documents have no tokens; empty files have no documents.
    """

    def scan(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in blocks:
            for file, start, size in frame[["file", "start", "size"]].itertuples(index=False):
                with open_file(file) as source:
                    source.seek(start)
                    lengths = block_pieces(np.frombuffer(source.read(size), f"<u{width}"), end_id)
                yield pd.DataFrame({
                    "file": file, "start": start, "piece": np.arange(len(lengths), dtype="int32"),
                    "n_tokens": lengths, "ends": np.int32(len(lengths) - 1),
                })

    kept = scratch_path(spark, "token-pieces")
    block_frame(spark, path, block_tokens * width).mapInPandas(scan, PIECES).write.parquet(kept)
    pieces = spark.read.schema(PIECES).parquet(kept)
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.where("piece = 0").select("file", "start", F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("before"))
    last = pieces.groupBy("file").agg(F.sum(F.when(F.col("piece") == 0, F.col("ends"))).alias("documents"))
    numbered = pieces.join(blocks, ["file", "start"]).withColumn("document", F.col("before") + F.col("piece"))
    total = numbered.groupBy("file", "document").agg(F.sum("n_tokens").alias("n_tokens"))
    return total.join(last, "file").where("document < documents OR n_tokens > 0").select("file", "document", "n_tokens")
