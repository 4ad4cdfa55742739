"""Predefined corpus queries over a directory with ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each applies one operator to a full table. Large outputs, such as texts and token ids, are reported as digests.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from cambist.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    minhash,
    packing,
    pieces,
    quality,
    secret_scan,
    suffix_dedup,
    top_k,
    url_filter,
)
from cambist.llm.url_filter import ALLOW, BLOCK, Rule
from cambist.llm.vocabularies import get_tokenizer_path
from cambist.operators.frames import ensure_parallelism
from cambist.sources.datasets import dataset_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_CAPACITY = packing.SequenceCapacity(tokens=2048)
END_OF_DOCUMENT_ID = 0

# DuckDB SQL: label each row of ``nodes`` with the smallest id reachable through the bidirectional ``links``.
_CONNECTED_COMPONENTS_SQL = """
    reached AS (SELECT id, id AS root FROM nodes UNION SELECT b, root FROM reached JOIN links ON a = id WHERE root < b),
    components AS (SELECT id, min(root) AS component_id, id = min(root) AS kept FROM reached GROUP BY id)"""


def link_graph_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to host reputation."""
    return url_filter.classify_pages(_read_table(spark, data_dir, "pages"), URL_RULES)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(RANK_FILE)
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(_read_documents(spark, data_dir), ranks_path), ranks_path
    )
    return decoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pivot_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity of at least 0.95; return each one's link count and component."""
    return embedding_dedup.find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


PIVOT_EMBEDDING_DEDUP_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS (FROM nodes WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
    links AS (
        SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON len(x.v) = len(y.v)
        WHERE x.id <> y.id AND list_cosine_similarity(x.v, y.v) >= 0.95),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, kept FROM components"""


def vector_best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences; return each piece's sequence, offset and token id checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces_df = pieces.tokenize_and_split(
        _read_documents(spark, data_dir),
        tokenizer_path,
        SEQUENCE_CAPACITY.tokens,
        END_OF_DOCUMENT_ID,
    )
    return packing.pack(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_CAPACITY,
    )


def string_kernel_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    model = language_id.fit_language_model(
        _read_table(spark, data_dir, "documents").filter(~_is_held_out())
    )
    predictions_df = language_id.identify_language(
        _read_documents(spark, data_dir), model
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes; return per-document removal counts and output digests."""
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return suffix_dedup.remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


SUFFIX_ARRAY_DEDUP_SQL = """
    WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, len(digits) // 2 AS size FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(size - 199)) AS start,
               unnest([md5_number(substr(digits, 2 * i + 1, 400)) FOR i IN range(size - 199)]) AS content
        FROM texts),
    repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
    gaps AS (
        SELECT doc_id, start AS until, lag(start + 200, 1, 0) OVER (PARTITION BY doc_id ORDER BY start) AS since
        FROM (FROM repeated UNION ALL SELECT doc_id, size FROM texts) QUALIFY since < until OR since = 0)
    SELECT doc_id, size AS n_bytes, (size - sum(until - since))::BIGINT AS n_removed,
           count(*) FILTER (until < size) AS n_spans,
           sha256(unhex(string_agg(substr(digits, 2 * since + 1, 2 * (until - since)), '' ORDER BY since)))
               AS kept_sha256
    FROM texts JOIN gaps USING (doc_id) GROUP BY doc_id, size"""


def ftrl_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 75% of the labeled documents, then score and classify all with a 0.7 threshold."""
    train_labels_df = _read_table(spark, data_dir, "labels").filter(~_is_held_out())
    weights = quality.fit_quality_model(
        _read_table(spark, data_dir, "documents"), train_labels_df
    )
    return quality.score_quality(_read_documents(spark, data_dir), weights).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def norm_bucketed_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbors of every 50th embedding, after quantizing to steps of 1/256."""
    vectors_df = _read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", top_k.quantize(col("embedding"), 256)
    )
    return top_k.top_k_inner_products(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )


NORM_BUCKETED_TOP_K_SQL = """
    WITH steps AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM steps q JOIN steps c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""


def multipart_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong findings by kind, hash their spans, and list all detected spans."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.STRONG_KINDS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def superminhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of 0.85 or more."""
    return minhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


SUPERMINHASH_DEDUP_SQL = rf"""
    WITH RECURSIVE nodes AS (
        SELECT doc_id AS id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
               regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT id,
               unnest([words[i:i + 2] FOR i IN range(1, len(words) + 1) IF i = 1 OR i + 2 <= len(words)]) AS s
        FROM nodes),
    sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
    links AS (
        SELECT x.id AS a, y.id AS b FROM sized x JOIN sized y USING (s) GROUP BY x.id, y.id, x.size, y.size
        HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS doc_id, (SELECT count(*) FROM shingles s WHERE s.id = c.id) AS n_shingles, component_id, kept
    FROM components c"""


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, which is excluded from all model training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2
