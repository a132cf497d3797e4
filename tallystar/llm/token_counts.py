"""Count tokens per document in a single pass, without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallystar.llm.bpe import WordEncoder
from tallystar.llm.texts import select_id_and_text, iter_text_blocks


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 text size `n_bytes`, and `n_tokens` (see `WordEncoder`).

    Texts are never truncated; null and empty texts have 0 bytes and 0 tokens. Returns one row per
    input row, including those with null or duplicate ids. Other columns are ignored.
    """
    encoder = WordEncoder(tokenizer_file)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                    "n_tokens": encoder.count(block["text"]),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long"
    )
