"""The separator scan recovers the original document boundaries for any block size."""

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.corpus import with_colliding_columns
from tillroll.llm.token_counts import count_tokens, list_token_files

SEPARATOR = 0x0102
# Two consecutive copies contain the separator's bytes, but not aligned to a token boundary.
LOOK_ALIKE = 0x0201


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 10_000)]
)
def test_merges_documents_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    doc_lengths = {"a b%20.bin": [0, 5, 6, 0, 0, 100, 1], "second.bin": [13, 2]}
    expected = []
    for name, lengths in doc_lengths.items():
        tokens = []
        for index, length in enumerate(lengths):
            expected.append((name, index, len(tokens), length, True))
            tokens += [LOOK_ALIKE] * length + [SEPARATOR]
        np.array(tokens, token_type).tofile(tmp_path / name)
    files_df = list_token_files(spark, str(tmp_path))
    actual = collect_rows(count_tokens(files_df, SEPARATOR, token_type, block_tokens))
    assert [(path.rpartition("/")[2], *rest) for path, *rest in actual] == expected


def test_handles_truncated_empty_and_unterminated_files(spark, tmp_path):
    contents = {
        "cut-off": np.array([1, SEPARATOR, 2, 3], "<u2").tobytes() + b"\x02",
        "empty": b"",
        "endless": bytes(2_000_000),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    file_rows = [
        (str(tmp_path / name), len(content)) for name, content in contents.items()
    ]
    files_df = spark.createDataFrame(
        [*file_rows * 2, (None, 4), ("x", None)], "path string, length long"
    )
    counts_df = count_tokens(
        with_colliding_columns(files_df, "n_tokens"), SEPARATOR, block_tokens=300_000
    )
    assert collect_rows(counts_df) == [
        (file_rows[0][0], 0, 0, 1, True),
        (file_rows[0][0], 1, 2, 2, False),
        (file_rows[2][0], 0, 0, 1_000_000, False),
    ]
    assert count_tokens(files_df.limit(0), SEPARATOR).isEmpty()
