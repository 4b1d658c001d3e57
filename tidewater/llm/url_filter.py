"""URL filter: a list of host and path rules, and association rules mined for the URLs it doesn't cover.

URLs that the list judges are the labelled ones.  Frequent combinations of
their host and path tokens that nearly always go with a blocked URL become
rules; an index from each rule's rarest token finds the rules of a URL.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.sources.tables import read_table

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.005, 0.9
_BLOCKED = "verdict=block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null URL or one without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://" + pattern, 1), F.lit(""))
    return pages.withColumn("host", F.translate(part(r"([^/?#]*)"), _UPPER, _LOWER)).withColumn("path", part(r"[^/?#]*([^?#]*)"))


def apply_rules(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add the longest fitting ``rule`` and its ``listed`` verdict, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):  # a later, longer rule goes before
        host, path = text.split("/", 1)
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{host}") & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return urls.withColumn("rule", rule).withColumn("listed", verdict)


def _tokens():
    named = lambda kind, column, pattern: F.transform(F.filter(F.split(column, pattern), lambda t: t != ""), lambda t: F.concat(F.lit(kind), t))
    return F.array_distinct(F.concat(named("host=", "host", r"[.]"), named("path=", "path", r"[/._-]")))


def token_classes(addresses: DataFrame) -> DataFrame:
    """Tokens that can be part of a rule: ``token, name, sure``; ``addresses`` are distinct rows ``tokens, listed``.

    Tokens found in the very same addresses share the ``name`` of one of them
    and are mined as one.  A token found in too few blocked addresses is left
    out.  One found in blocked addresses only is ``sure``: no combination with
    it can say more than it does alone.
    """
    row = F.xxhash64("tokens", "listed")
    tokens = addresses.select(F.explode("tokens").alias("token"), "listed", row.alias("row")).groupBy("token")
    same = F.struct(F.count("*").alias("n"), F.bit_xor("row"), F.sum(F.col("row").cast("decimal(38,0)")))
    tokens = tokens.agg(same.alias("same"), F.count_if(F.col("listed") == "block").alias("blocked"))
    often = tokens.where(F.col("blocked") >= LEAST_SUPPORT * addresses.count())
    names = often.groupBy("same").agg(F.min("token").alias("name"))
    return often.join(names, "same").select("token", "name", (F.col("blocked") == F.col("same.n")).alias("sure"))


def mine_rules(addresses: DataFrame, classes: DataFrame) -> DataFrame:
    """Combinations of token classes that go with blocked addresses: ``tokens, confidence``.

    A combination is left out if a part of it is already at least as sure.
    """
    sure = classes.where("sure").select(F.array("name").alias("tokens"), F.lit(1.0).alias("confidence")).distinct()
    named = addresses.withColumn("row", F.xxhash64("tokens", "listed")).withColumn("token", F.explode("tokens"))
    named = named.join(classes.where("not sure"), "token").groupBy("row", "listed").agg(F.collect_set("name").alias("names"))
    items = F.when(F.col("listed") == "block", F.concat("names", F.array(F.lit(_BLOCKED)))).otherwise(F.col("names"))
    items = stored(addresses.sparkSession, named.select(items.alias("items")), "urls")
    if not (n := items.count()):
        return sure
    support = min(LEAST_SUPPORT * addresses.count() / n, 1.0)
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(items).associationRules
    found = found.where(F.col("consequent")[0] == _BLOCKED).select(F.array_sort("antecedent").alias("tokens"), "confidence")
    parts = found.select(F.col("tokens").alias("part"), F.col("confidence").alias("sure"))
    within = (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("sure") >= F.col("confidence"))
    # One token of every part is also in the whole, so parts are found through their first token.
    whole = found.withColumn("token", F.explode("tokens"))
    covered = whole.join(parts.withColumn("token", F.col("part")[0]), "token").where(within).select("tokens").distinct()
    return found.join(covered, "tokens", "left_anti").union(sure)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page; rows with equal ids stay separate rows.

    Where no listed rule fits, a URL is blocked if it has a token of every
    class in a mined rule, and allowed otherwise.  However often an address
    occurs, it teaches the rules once.  Without blocked URLs nothing is mined.
    """
    urls = apply_rules(split_urls(pages.select("page_id", "url")), rules).withColumn("tokens", _tokens())
    addresses = urls.where("listed is not null and size(tokens) > 0").select("tokens", "listed").distinct()
    addresses = stored(spark, addresses, "urls")
    open_urls = urls.where("listed is null").select("tokens").distinct()
    judged = urls.withColumn("blocked", F.lit(None).cast("boolean"))
    if not addresses.where("listed = 'block'").isEmpty():
        classes = stored(spark, token_classes(addresses), "urls")
        mined = stored(spark, mine_rules(addresses, classes), "urls").withColumnRenamed("tokens", "wanted")
        often = addresses.select(F.explode("tokens").alias("name")).groupBy("name").count()
        rarest = Window.partitionBy("wanted").orderBy("count", "name")
        index = mined.withColumn("name", F.explode("wanted")).join(often, "name").withColumn("rank", F.row_number().over(rarest)).where("rank = 1")
        own = open_urls.withColumn("token", F.explode("tokens")).join(classes, "token").groupBy("tokens").agg(F.collect_set("name").alias("names"))
        hits = own.withColumn("name", F.explode("names")).join(index.select("name", "wanted"), "name")
        hits = hits.where(F.size(F.array_except("wanted", "names")) == 0).select("tokens", F.lit(True).alias("blocked")).distinct()
        judged = urls.join(hits, "tokens", "left")
    verdict = F.coalesce("listed", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts on the URLs of all pages by the standing rule list and what it teaches."""
    return judge_urls(spark, read_table(spark, base, "pages", ("page_id", "url")), URL_RULES)
