"""Resolve differently named merchants that belong to the same business into brands.

``DROGARIA AURORA``, ``AURORA FARMACIA CENTRO`` and ``PAG*AURORA LTDA`` are not spelling variants,
but they match once generic words are removed: business types, locations, legal forms, marketplaces
and payment processors. The generic words are learned from the merchant names themselves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.rows import top_by_weight
from cardmart.functions.text import normalize_text, words
from cardmart.matching.spellings import (
    summarize_components,
    find_single_edit_pairs,
    seller,
    build_spelling_links,
)
from cardmart.model import Star
from cardmart.operators.components import label_components
from cardmart.operators.joins import count_keys, salted_join, lookup_join, union_by_name
from cardmart.operators.spending import debits
from cardmart.sources.scratch import stage

# A name's rarest word is assumed to identify its owner. It counts as co-occurring with the words
# in that name that are at least this many times as frequent.
MIN_FREQUENCY_RATIO = 3
# A word is generic if it co-occurs with at least this many distinct owner words...
MIN_COOCCURRING_WORDS = 3
# ...and that count is at least this fraction of the names containing it. A chain's name is itself
# the rarest word, so it does not qualify.
MIN_COOCCURRENCE_SHARE = 0.3
# For shorter words, an edit distance of 1 is not evidence of a typo.
MIN_TYPO_LETTERS = 4

MIN_SHARED_CARDS = 2
MIN_SHARED_SHARE = 0.2


def resolve_merchant_brands(star: Star) -> DataFrame:
    """Assign each merchant to a brand, with the brand's size, most used name and total debits.

    ``core`` is the name with generic words removed. Merchants belong to the same brand if they are
    spelling variants, have the same words in any order, or have the same core and either the same
    main category or overlapping cards. This keeps a bakery and a garage that only share a surname
    from being merged.
    """
    merchants = _with_core_names(star.merchants)
    # In AURORA*PEDIDO 12, the text after the asterisk is not a seller, so skip spelling matches.
    has_seller = F.arrays_overlap(
        words(seller(F.col("merchant"))), F.split("core", " ")
    )
    spelling_links = build_spelling_links(
        merchants.filter(F.isnull("core") | has_seller)
    )
    word_links = merchants.select("merchant_id", "wording").toDF("a", "b")
    links = union_by_name(
        [spelling_links, word_links, _link_by_core_name(merchants, debits(star))]
    )
    members = label_components(merchants.drop("wording"), "merchant_id", links)
    return summarize_components(members, star, "brand")


def _with_core_names(merchants: DataFrame) -> DataFrame:
    """Add the ``core`` name and ``wording``, the lowest id among merchants with the same words."""
    tokenized = merchants.withColumn("words", words(normalize_text(F.col("merchant"))))
    wordings = stage(
        tokenized.groupBy("words").agg(F.min("merchant_id").alias("wording"))
    )
    occurrences = wordings.select("wording", F.explode("words").alias("key"))
    # Include numbers and truncated words in the core only if no other words remain.
    strong_words = F.collect_list(F.when(~F.col("is_weak"), F.col("key")))
    core = F.when(F.size(strong_words) > 0, strong_words).otherwise(
        F.collect_list("key")
    )
    vocab = stage(_build_vocabulary(occurrences))
    distinctive_words = vocab.join(
        _find_generic_words(occurrences, vocab), "key", "left_anti"
    )
    core_names = (
        salted_join(occurrences, distinctive_words, ["key"], ["wording"], counts=vocab)
        .groupBy("wording")
        .agg(F.array_join(F.sort_array(core), " ").alias("core"))
    )
    core_lookup = wordings.filter(F.size("words") > 0).join(
        core_names, "wording", "left"
    )
    return stage(tokenized.join(core_lookup, "words", "left").drop("words"))


def _is_number() -> Column:
    return F.col("key").rlike(r"\A\p{N}+\z")


def _build_vocabulary(occurrences: DataFrame) -> DataFrame:
    """Count wordings per word as ``n``, flagging numbers and prefixes of more frequent words."""
    counts = stage(count_keys(occurrences, ["key"]).withColumn("id", F.xxhash64("key")))
    prefixes = (
        counts.filter(F.col("n") >= MIN_FREQUENCY_RATIO)
        .withColumn("letters", F.explode(F.sequence(F.lit(0), F.length("key") - 1)))
        .groupBy(F.xxhash64(F.left("key", "letters")).alias("id"))
        .agg(F.max("n").alias("n_whole"))
    )
    is_truncated = F.zeroifnull("n_whole") >= MIN_FREQUENCY_RATIO * F.col("n")
    is_weak = (_is_number() | is_truncated).alias("is_weak")
    return counts.join(prefixes, "id", "left").select(*counts.columns, is_weak)


def _find_generic_words(occurrences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Find generic words and their misspellings, which would otherwise look like rare names."""
    with_counts = salted_join(
        occurrences, vocab.filter("NOT is_weak"), ["key"], ["wording"], counts=vocab
    )
    rarest_word = F.min(F.struct("n", "key")).over(Window.partitionBy("wording"))
    cooccurrences = (
        with_counts.withColumn("owner", rarest_word)
        .filter(F.col("n") >= MIN_FREQUENCY_RATIO * F.col("owner.n"))
        .groupBy("key")
        .agg(F.count_distinct("owner.key").alias("companions"))
    )
    threshold = F.greatest(
        F.lit(MIN_COOCCURRING_WORDS), F.col("n") * MIN_COOCCURRENCE_SHARE
    )
    is_generic = (F.zeroifnull("companions") >= threshold).alias("is_generic")
    vocab = stage(
        vocab.join(cooccurrences, "key", "left").select("key", "id", is_generic)
    )
    misspellings = (
        find_single_edit_pairs(vocab.filter(~_is_number()), MIN_TYPO_LETTERS)
        .filter(F.col("a.is_generic") != F.col("b.is_generic"))
        .select(F.explode(F.array("a.key", "b.key")).alias("key"))
    )
    return union_by_name([vocab.filter("is_generic").select("key"), misspellings])


def _link_by_core_name(merchants: DataFrame, charges: DataFrame) -> DataFrame:
    """Link merchants that share a core name to a representative merchant rather than pairwise."""
    is_reworded = F.min("wording") < F.max("wording")
    cores = (
        merchants.groupBy("core")
        .agg(is_reworded.alias("is_reworded"))
        .filter("is_reworded")
    )
    candidates = lookup_join(
        merchants.select("merchant_id", "core"), cores, "core", "left_semi"
    )
    purchases = charges.select("merchant_id", "category_id", "card_id")
    purchases = stage(purchases.join(candidates, "merchant_id"))
    return union_by_name(
        [_link_by_category(purchases), _link_by_shared_customers(purchases)]
    )


def _link_by_category(purchases: DataFrame) -> DataFrame:
    top_categories = (
        purchases.groupBy("core", "merchant_id", "category_id")
        .agg(F.count("*").alias("n"))
        .filter(F.isnotnull("category_id"))
        .groupBy("core", F.col("merchant_id").alias("a"))
        .agg(top_by_weight("category_id", "n").alias("category_id"))
    )
    representatives = top_categories.groupBy("core", "category_id").agg(
        F.min("a").alias("b")
    )
    return lookup_join(top_categories, representatives, ["core", "category_id"]).select(
        "a", "b"
    )


def _link_by_shared_customers(purchases: DataFrame) -> DataFrame:
    cards = purchases.select("core", "merchant_id", "card_id").dropna().distinct()
    counts = cards.groupBy("core", "merchant_id").agg(F.count("*").alias("cards"))
    largest = counts.groupBy("core").agg(
        top_by_weight("merchant_id", "cards").alias("merchant_id")
    )
    target_cards = lookup_join(cards, largest, ["core", "merchant_id"]).toDF(
        "core", "b", "card_id"
    )
    n_shared = F.count("b")
    has_overlap = n_shared >= F.greatest(
        F.lit(MIN_SHARED_CARDS), F.count("*") * MIN_SHARED_SHARE
    )
    return (
        cards.join(target_cards, ["core", "card_id"], "left")
        .groupBy(F.col("merchant_id").alias("a"))
        .agg(F.when(has_overlap, F.min("b")).alias("b"))
    )
