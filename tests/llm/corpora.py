"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import itertools
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SCHEMAS = {
    "documents": "doc_id int64, text string, lang string, source string, n_chars int64",
    "labels": "doc_id int64, quality int32, toxic int32",
    "benchmark": "item_id int64, text string",
}

# Synthetic texts that are null, empty, blank, repetitive or full of unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "\x00\x00 \x00",
    "12345 678 !!! ###",
    "naïve café ÉCOLE 東京タワー 🙂🙂 İ ß \x1c\x85",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "go " * 300,
    "a" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block row key n total label score kept removed text_hash tree original start".split()


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze é"
) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = [f"x{seed}y{edit_index}"] * n_inserted
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema}"
    ).coalesce(2)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def write_corpus(
    output_dir: Path,
    docs: list,
    labels: list,
    benchmark_items: list,
    extra_cols: Sequence = (),
) -> str:
    """Write the documents, labels and benchmark tables, each with constant ``extra_cols`` added."""
    for (name, schema), rows in zip(SCHEMAS.items(), (docs, labels, benchmark_items)):
        arrow_schema = pa.schema(tuple(field.split()) for field in schema.split(", "))
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        for column in extra_cols:
            table = table.append_column(column, pa.repeat("mine", len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def min_substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def jaccard_classes(
    rows: Sequence[tuple[int, str | None]],
) -> list[tuple[int, int, int]]:
    """Return each row's id, similarity class and link count, by brute-force pairwise comparison."""
    shingle_sets = []
    for _, text in rows:
        words = words_of((text or "").lower())
        shingle_sets.append(
            {
                " ".join(words[i : i + 5])
                for i in range(max(len(words) - 4, bool(words)))
            }
        )
    class_ids, n_links = [doc_id for doc_id, _ in rows], Counter()
    for i, j in itertools.combinations(range(len(rows)), 2):
        smaller, larger = sorted([shingle_sets[i], shingle_sets[j]], key=len)
        if smaller and 9 * len(smaller & larger) >= 4 * (len(smaller) + len(larger)):
            n_links.update([i, j])
            merged_ids = class_ids[i], class_ids[j]
            class_ids = [
                min(merged_ids) if class_id in merged_ids else class_id
                for class_id in class_ids
            ]
    return [(doc_id, class_ids[i], n_links[i]) for i, (doc_id, _) in enumerate(rows)]


def remove_repeated_spans(
    texts: Iterable[str | None], window_size: int
) -> list[tuple[bytes, list]]:
    """Return each text's remaining bytes and removed spans. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                remaining_bytes,
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
            )
        )
    return results


def without_repeated_passages(
    texts: Sequence[str | None], ngram_size: int
) -> list[str]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]

    ngram_counts = Counter(
        ngram for text in texts for ngram in get_ngrams(words_of(text))
    )
    results = []
    for words in map(words_of, texts):
        starts = (
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        )
        removed_indices = {i + offset for i in starts for offset in range(ngram_size)}
        results.append(
            " ".join(word for i, word in enumerate(words) if i not in removed_indices)
        )
    return results
