"""Near-copy descriptions with MinHash locality-sensitive hashing.

The exact earliest-copy rule only catches reposts with identical title,
listing and issuer. Reposts often change those while the description stays
nearly the same. Each description (whole text) becomes a set of word
3-gram shingles; `num_bands * rows_per_band` MinHash values are computed
with JVM hash functions, and every band of `rows_per_band` values is hashed
into a bucket. Postings sharing a bucket in any band are likely to have a
Jaccard similarity near or above (1 / num_bands) ** (1 / rows_per_band).

No pairs are emitted: buckets are aggregated (partial aggregation keeps a
hot bucket cheap), and each posting reports the smallest id it shares a
bucket with and how many other postings share one of its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 3


def with_shingles(df: DataFrame, text_col: str, n: int = SHINGLE_WORDS) -> DataFrame:
    """Add `_shingles`: distinct word n-grams of the lower-cased text (the words
    themselves for texts shorter than n words).

    Spark ML's tokenizer and n-gram transformers do the splitting in JVM code.
    """
    from pyspark.ml.feature import NGram, RegexTokenizer
    tok = RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[^\p{L}\p{N}]+",
                         toLowercase=True, minTokenLength=1)
    grams = NGram(n=n, inputCol="_words", outputCol="_grams")
    out = grams.transform(tok.transform(df.where(F.col(text_col).isNotNull())))
    sets = F.array_distinct(F.when(F.size("_grams") > 0, F.col("_grams")).otherwise(F.col("_words")))
    return out.withColumn("_shingles", sets).drop("_words", "_grams")


def minhash_signatures(df: DataFrame, text_col: str, num_hashes: int) -> DataFrame:
    """The other columns of `df` plus `_sig`: `num_hashes` MinHash values of the text.

    Shingles are exploded to rows so that the hash functions run as
    code-generated column expressions, and each signature value is the
    minimum of one hash over a row's shingles, taken by a partial aggregate.
    """
    keys = [c for c in df.columns if c != text_col]
    sh = with_shingles(df, text_col).select(*keys, F.explode("_shingles").alias("_s"))
    sig = sh.groupBy(*keys).agg(*[F.min(F.xxhash64(F.lit(k), F.col("_s"))).alias(f"_h{k}")
                                  for k in range(num_hashes)])
    return sig.select(*keys, F.array(*[F.col(f"_h{k}") for k in range(num_hashes)]).alias("_sig"))


def signature_bands(sig: DataFrame, num_bands: int, rows_per_band: int) -> DataFrame:
    """Explode rows with a `_sig` column into (band, bucket) pairs."""
    keys = [c for c in sig.columns if c != "_sig"]
    bands = [F.struct(F.lit(b).alias("band"),
                      F.xxhash64(F.lit(b), *[F.col("_sig")[k] for k in range(b * rows_per_band, (b + 1) * rows_per_band)])
                      .alias("bucket"))
             for b in range(num_bands)]
    out = sig.select(*keys, F.explode(F.array(*bands)).alias("_b"))
    return out.select(*keys, F.col("_b.band").alias("band"), F.col("_b.bucket").alias("bucket"))


def minhash_bands(df: DataFrame, text_col: str, num_bands: int = 8, rows_per_band: int = 4) -> DataFrame:
    """Explode each row into (band, bucket) pairs from MinHash signatures."""
    sig = minhash_signatures(df, text_col, num_bands * rows_per_band)
    return signature_bands(sig, num_bands, rows_per_band)


def signature_similarity(a: Column, b: Column) -> Column:
    """Share of equal positions of two signatures: an estimate of Jaccard similarity."""
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, F.lit(1)).otherwise(F.lit(0)))
    return F.aggregate(same, F.lit(0), lambda acc, x: acc + x) / F.size(a)


def near_duplicate_descriptions(active: DataFrame, num_bands: int = 8, rows_per_band: int = 4) -> DataFrame:
    """Active postings whose description shares a MinHash bucket with another posting.

    Columns: _id, website, url, group_id (smallest _id sharing any of its
    buckets), matches (postings sharing its most shared bucket, minus itself).
    """
    b = minhash_bands(active.select("_id", "website", "url", "description"), "description",
                      num_bands, rows_per_band)
    buckets = (b.groupBy("band", "bucket")
               .agg(F.min("_id").alias("_rep"), F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= 2))
    j = b.join(buckets, ["band", "bucket"])
    return (j.groupBy("_id", "website", "url")
            .agg(F.min("_rep").alias("group_id"), (F.max("_n") - 1).cast("bigint").alias("matches")))
