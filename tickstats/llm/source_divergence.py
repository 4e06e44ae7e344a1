"""How far the word use of sources lies apart, language by language.

A count vectoriser learns the vocabulary of every language and turns documents into
sparse count vectors, which are summed by source.  Sources are compared by the
triangular divergence of their smoothed word shares, in whole numbers
throughout, so results do not depend on the order of additions.

Two sources are compared over the whole vocabulary but only visit words that both
use.  For a word that one of them lacks, the term depends on the other's count alone, and
few different counts occur; so these terms are summed once per count.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickstats.llm.storage import read_collection, saved
from tickstats.session import fresh_folder

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SHARE = 1_000_000_000  # shares are counted in billionths
EVERY_WORD = 2**31 - 1
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are made of letters and of all characters beyond ASCII.
_BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalpha())


def _share(count: Column | str, total: str, vocabulary: str) -> Column:
    """The smoothed share of a word with ``count`` occurrences, at least 1."""
    count = F.col(count) if isinstance(count, str) else count
    # Decimal, because a frequent word of a large collection would overflow.
    part = F.lit(SHARE).cast("decimal(38,0)") * (count + 2)
    return F.call_function("div", part, (F.col(total) + 2 * F.col(vocabulary)).cast("decimal(38,0)")) + 1


def _apart(p: str | Column, q: str | Column) -> Column:
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def word_counts(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Terms by number (``word, term``) and the uses of each language's words (``lang, source, word, count``).

    A language keeps the terms that at least ``least`` of its documents use.  One fit serves
    all languages: a term that is frequent enough in one of them is so in the whole
    collection, and the sums by source say where.
    """
    spark = docs.sparkSession
    terms = F.split(F.translate("text", _UPPER + _BETWEEN, _UPPER.lower() + " " * len(_BETWEEN)), " ")
    rows = docs.select("lang", "source", terms.alias("terms"))
    # Splitting leaves empty terms between separators, which are no words.  The vectoriser
    # refuses an empty vocabulary, so there is always such a term for it to keep.
    spare = spark.range(least).select(F.array(F.lit("")).alias("terms"))
    fitted = CountVectorizer(inputCol="terms", outputCol="counts", minDF=least, vocabSize=EVERY_WORD).fit(rows.select("terms").union(spare))
    path = fresh_folder(spark, "vocabulary")
    fitted.save(path)
    vocabulary = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("word", "term"))
    vocabulary = saved(vocabulary.where("term <> ''"), "terms")
    vector = F.unwrap_udt("counts")
    entries = F.explode(F.arrays_zip(vector["indices"].alias("word"), vector["values"].alias("count"))).alias("entry")
    used = fitted.transform(rows).select("lang", "source", entries).groupBy("lang", "source", "entry.word").agg(
        F.sum(F.col("entry.count").cast("long")).alias("count"), F.count(F.lit(1)).alias("docs"))
    used = saved(used, "word-uses")
    kept = used.groupBy("lang", "word").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).join(vocabulary, "word", "left_semi")
    return vocabulary, saved(used.join(kept.select("lang", "word"), ["lang", "word"]).drop("docs"), "source-counts")


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that occur together.

    Part ``pair`` ranks the other sources of the language by their divergence from this one,
    part ``term`` the ``top`` terms that this source uses more than the language does.  Equal
    values rank by item.  NULL texts, languages and sources count as empty ones; a source without words still
    takes part.  Repeated rows count each.  An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vocabulary, counts = word_counts(docs, least)
    whole = saved(counts.groupBy("lang", "word").agg(F.sum("count").alias("count")), "language-counts")
    sizes = whole.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("count").alias("of_lang"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("used"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes.drop("of_lang"), "lang", "left")
    groups = groups.select("lang", "source", zero("n"), zero("used"), zero("v"))
    # Without any kept word there is nothing to share out.
    groups = saved(groups.withColumn("unused", F.when(F.col("v") > 0, _share(F.lit(0), "n", "v"))), "source-groups")
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "word", "unused", _share("count", "n", "v").alias("p"))
    shares = saved(shares, "source-shares")

    first, second = (shares.select("lang", "word", *[F.col(c).alias(c + x) for c in ("source", "p", "unused")]) for x in "ab")
    both = first.join(second, ["lang", "word"]).where("sourcea < sourceb").groupBy("lang", "sourcea", "sourceb").agg(
        F.count(F.lit(1)).alias("shared"),
        F.sum(_apart("pa", "pb") - _apart("pa", "unusedb") - _apart("unuseda", "pb")).alias("together"),
    )
    # What the words of one source add where the other has none of them.
    levels = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("words"))
    others = groups.select("lang", F.col("source").alias("other"), F.col("unused").alias("q"))
    alone = levels.join(others, "lang").where("source <> other").groupBy("lang", "source", "other").agg(
        F.sum(F.col("words") * _apart("p", "q")).alias("alone"))
    a, b = (groups.select("lang", "v", *[F.col(c).alias(c + x) for c in ("source", "used", "unused")]) for x in "ab")
    pairs = a.join(b.drop("v"), "lang").where("sourcea < sourceb").join(both, ["lang", "sourcea", "sourceb"], "left")
    for x, y in ("ab", "ba"):
        one = alone.select("lang", F.col("source").alias("source" + x), F.col("other").alias("source" + y), F.col("alone").alias("alone" + x))
        pairs = pairs.join(one, ["lang", "sourcea", "sourceb"], "left")
    neither = F.col("v") - F.col("useda") - F.col("usedb") + zero("shared")
    value = zero("together") + zero("alonea") + zero("aloneb") + F.coalesce(neither * _apart("unuseda", "unusedb"), F.lit(0))
    pairs = saved(pairs.select("lang", "sourcea", "sourceb", value.alias("value")), "source-pairs")
    pairs = pairs.select("lang", F.col("sourcea").alias("source"), F.col("sourceb").alias("item"), "value").union(
        pairs.select("lang", "sourceb", "sourcea", "value"))

    whole = whole.join(sizes, "lang").select("lang", "word", _share("count", "of_lang", "v").alias("q"))
    terms = shares.join(whole, ["lang", "word"]).where("p > q").join(vocabulary, "word")
    terms = terms.select("lang", "source", F.col("term").alias("item"), _apart("p", "q").alias("value"))

    nth = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", nth.alias("rank"))
    return ranked(pairs, "pair").union(ranked(terms, "term").where(F.col("rank") <= top))


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the word use of all sources within each language."""
    return source_divergence(read_collection(spark, data_dir, "documents"))
