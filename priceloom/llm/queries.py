"""Queries that run the text operators on a directory of tables and return compact results to compare and store."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    sha2,
    size,
    substring,
    transform,
    when,
)

from priceloom.llm.alignment import align_documents, with_link_support
from priceloom.llm.byte_pairs import (
    BytePairCodec,
    DocumentEncoder,
    decode_documents,
    encode_documents,
    create_encoder,
)
from priceloom.llm.decontamination import flag_contaminated, split_questions_and_answers
from priceloom.llm.language_model import score_documents
from priceloom.llm.near_duplicates import cluster_duplicates
from priceloom.llm.packing import pack_documents
from priceloom.llm.personal_data import SEED_RULES, find_personal_data
from priceloom.llm.quality import classify_quality
from priceloom.llm.secret_scan import BASE_RULES, find_secrets
from priceloom.llm.support.expressions import let
from priceloom.llm.support.pieces import SentencePieceEncoder
from priceloom.llm.support.subwords import Encoder, default_tokenizer
from priceloom.llm.token_files import TokenFiles
from priceloom.llm.word_frequencies import unigram_scores
from priceloom.storage.scratch import new_scratch_path

# End-of-document token ids for token files, packed windows and the language model, respectively.
FILE_END_ID = 0
WINDOW_END_ID = 1
END_OF_TEXT_ID = 50256


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as high quality."""
    return table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items, split into questions and answers."""
    return split_questions_and_answers(table(spark, data_dir, "benchmark"))


def create_window_encoder(tokenizer_path: str | None = None) -> DocumentEncoder:
    """Create the document encoder used for sequence packing."""
    return DocumentEncoder(
        BytePairCodec(tokenizer_path or default_tokenizer()), WINDOW_END_ID
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with benchmark contamination and report the leaked items."""
    return flag_contaminated(
        table(spark, data_dir, "documents"), benchmark_items(spark, data_dir)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: well-formed addresses and numbers, plus identifiers detected from context."""
    detections = find_personal_data(table(spark, data_dir, "documents"))
    return _build_span_report(
        detections, col("seed_spans"), [rule.kind for rule in SEED_RULES]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether to keep it."""
    return classify_quality(
        table(spark, data_dir, "documents"), trusted_documents(spark, data_dir)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_duplicates(table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of the credentials found in each document."""
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _build_span_report(
        find_secrets(table(spark, data_dir, "documents")), base_spans, kinds
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the unigram and self-attention models, with 10% held out."""
    documents = table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    encoder = create_encoder(tokenizer_path or default_tokenizer(), END_OF_TEXT_ID)
    scores = unigram_scores(documents, ~held_out).join(
        score_documents(documents, ~held_out, encoder), "doc_id"
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )
    return scores.select("doc_id", held_out.alias("held_out"), *metric_cols)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into windows that preserve the corpus's source mix, and report the position of each piece."""
    windows = pack_documents(
        table(spark, data_dir, "documents"), create_window_encoder(tokenizer_path)
    )

    def with_checksums(ids: Column) -> Column:
        def add_checksum(piece: Column) -> Column:
            piece_ids = substring(
                ids,
                (4 * piece["offset"] + 1).cast("int"),
                (4 * piece["length"]).cast("int"),
            )
            return piece.withField("ids_crc32", crc32(piece_ids))

        return transform("pieces", add_checksum)

    pieces = windows.select("sequence_id", inline(let(col("ids"), with_checksums)))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and report each document's offset and checksum."""
    encoder = Encoder(tokenizer_path or default_tokenizer(), FILE_END_ID)
    files = TokenFiles.write(
        table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark, "tokens"),
        encoder,
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    piece_model_path: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent the alignment links are."""
    bpe_codec = BytePairCodec(
        tokenizer_path or default_tokenizer(), special_tokens=False
    )
    sp_encoder = SentencePieceEncoder(
        piece_model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    aligned = align_documents(
        table(spark, data_dir, "documents"), bpe_codec, sp_encoder
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    with_support = with_link_support(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return with_support.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_path or default_tokenizer())
    encoded = encode_documents(table(spark, data_dir, "documents"), codec)
    return decode_documents(encoded, codec).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return each document's ``base_spans`` counts by kind, their digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
