"""Count tokens to budget a training run and flag documents that exceed the context window."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.columns import pack_row, unpack_row, null_to_empty
from tablewash.llm.tokenizing import Vocabulary, load_encoder
from tablewash.schema import require_columns

_TEXTS_PER_BATCH = 1024


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    ``tokenizer`` is the path to a tokenizer file. Only the text column is sent to Python, where it
    is tokenized in batches of equal byte size, and only the counts are returned. No shuffle is needed.

    Null texts are treated as empty and have 0 tokens. Long texts are not truncated. Each input row,
    including duplicates, produces one output row, and empty input returns no rows. Other columns
    pass through, including nulls, except that the three output columns are overwritten if present.
    """
    require_columns(docs, text)
    vocabulary = Vocabulary.read(tokenizer)

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(vocabulary)
        for texts in batches:
            for start in range(0, len(texts), _TEXTS_PER_BATCH):
                yield pa.array(
                    encoder.count(texts.slice(start, _TEXTS_PER_BATCH).to_pylist())
                )

    docs_with_counts = pack_row(
        docs,
        n_bytes=F.octet_length(null_to_empty(text)),
        n_tokens=token_count(null_to_empty(text)),
    )
    return unpack_row(
        docs_with_counts,
        n_bytes=F.col("n_bytes").cast("long"),
        n_tokens=F.col("n_tokens"),
        over_limit=F.col("n_tokens") > limit,
    )
