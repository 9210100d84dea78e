"""Build packed training windows from raw documents: filter, deduplicate, decontaminate, redact secrets, pack.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage processes texts without truncation, drops rows with a null
``doc_id``, and returns an empty result for empty input. Extra columns, regardless of name, pass through all
stages except the last.

    spark-submit corpus_pipeline.py /data/tables /data/windows
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from priceloom.llm.decontamination import drop_contaminated
from priceloom.llm.near_duplicates import drop_duplicates
from priceloom.llm.packing import pack_documents
from priceloom.llm.quality import keep_quality
from priceloom.llm.queries import (
    benchmark_items,
    table,
    trusted_documents,
    create_window_encoder,
)
from priceloom.llm.secret_scan import redact_secrets
from priceloom.llm.support.cluster import ScratchSpace, stored
from priceloom.session import create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts, and texts that differ too much from the documents labelled as high quality.

    Rows with the same id are kept or dropped together. Long texts are scored on all their words.
    """
    return keep_quality(docs, trusted_documents(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near duplicates, keeping one row with the lowest id per group.

    Null and blank texts count as duplicates of each other. Long texts are compared on all their shingles.
    """
    return drop_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item anywhere in their text, regardless of length.

    Null and empty texts are kept. Rows with the same id are kept or dropped together.
    """
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates. Null texts remain null, and long texts are scanned in full.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2048-token windows that each match the overall source distribution.

    A null or empty text yields only its end token, and a long text spans multiple windows. Duplicate rows are
    each packed, and a null source is treated as a separate source.
    """
    return pack_documents(docs, create_window_encoder())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_credentials),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read back for the next stage."""
    docs = table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("windows", help="new Parquet folder for the packed windows")
    options = parser.parse_args()
    run(create_session(), options.data).write.parquet(options.windows)


if __name__ == "__main__":
    main()
