"""Test matching against brute-force pairwise comparison. All names are synthetic."""

from itertools import combinations
from random import Random

from cardmart.matching.brands import resolve_merchant_brands
from cardmart.matching.similar_cards import find_similar_cards
from cardmart.matching.spellings import find_merchant_name_matches
from cardmart.model import DIM_MERCHANT
from tests.building import (
    make_dataframe,
    random_word,
    line,
    make_star,
    statement_file_name,
    transaction,
)
from tests.comparing import rows


def one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_name_pairs_at_edit_distance_one_are_found_exactly_once(spark):
    rng = Random(23)
    long_name = "".join(rng.choices("ABC", k=3000))
    keys = {"".join(rng.choices("AB", k=rng.randint(7, 10))) for _ in range(400)}
    keys |= {long_name + "X", long_name + "Y", long_name + "XYZ"}
    records = [
        {"merchant_id": merchant_id, "merchant": key}
        for merchant_id, key in enumerate(sorted(keys))
    ]

    matches_df = find_merchant_name_matches(
        make_dataframe(spark, DIM_MERCHANT.schema, records)
    )
    pairs = combinations(sorted(key for key in keys if len(key) >= 8), 2)
    assert rows(matches_df.select("key_a", "key_b")) == [
        pair for pair in pairs if one_edit_apart(*pair)
    ]


def test_spelling_variants_are_grouped_transitively(answer):
    names = [
        "PADARIA SOL",
        "PAG*Padaria Sól 2",
        "PADARIA SAL",
        "PADARIA MAL",
        "PADARIA MAL",
        "BAR",
    ]
    assert answer(
        "merchant_groups", [transaction(merchant=name) for name in names]
    ) == [
        *((merchant_id, 1, 4, "PADARIA MAL", 50) for merchant_id in range(1, 5)),
        (5, 5, 1, "BAR", 10),
    ]


def test_accounts_are_linked_by_named_holders_only(answer):
    holders = [(1, "ANA"), (2, "ANA"), (2, "BIA"), (3, "BIA"), (3, "-"), (4, "-")]
    lines = [
        line(source_file=statement_file_name(account=account), holder_raw=name)
        for account, name in holders
    ]
    assert answer("linked_accounts", lines=lines) == [
        *((f"000000000{account}", "0000000001", 3, 2, 50) for account in (1, 2, 3)),
        ("0000000004", "0000000004", 1, 0, 10),
    ]


def test_find_similar_cards_has_exact_jaccard_scores_and_high_recall(spark):
    rng = Random(29)
    merchants_by_card = {
        card: {
            card % 12 * 100 + merchant
            for merchant in rng.sample(range(18), rng.randint(3, 12))
        }
        for card in range(150)
    }
    merchants_by_card[150] = set(range(1200))
    hot_merchant = 9999
    purchases = [
        (card, merchant)
        for card in merchants_by_card
        for merchant in [
            *merchants_by_card[card],
            *merchants_by_card[card],
            hot_merchant,
            None,
        ]
    ]
    transactions = [
        transaction(card_id=card, merchant_id=merchant) for card, merchant in purchases
    ]
    transactions += [
        transaction("-1", card_id=1, merchant_id=0),
        transaction(card_id=None),
    ]

    expected = set()
    for a, b in combinations(
        (card for card in merchants_by_card if len(merchants_by_card[card]) >= 5), 2
    ):
        intersection_size = len(merchants_by_card[a] & merchants_by_card[b])
        union_size = len(merchants_by_card[a] | merchants_by_card[b])
        if 10 * intersection_size >= 3 * union_size:
            expected.add((a, b, intersection_size, intersection_size / union_size))
    actual = rows(find_similar_cards(make_star(spark, transactions).facts))
    assert len(expected) > 100
    assert set(actual) <= expected and len(actual) == len(set(actual)) >= 0.98 * len(
        expected
    )


def test_brand_resolution_merges_name_variants_and_separates_unrelated_businesses(
    spark,
):
    rng = Random(31)
    templates = (
        "DROGARIA {}",
        "FARMACIA {}",
        "{} LTDA",
        "PAG*{}",
        "{} CENTRO",
        "POSTO {}",
        "BAR {}",
    )
    unrelated_names = [
        template.format(random_word(rng)) for template in templates for _ in range(8)
    ]
    businesses = [
        # One chain, with variants for two business types, a branch, a payment processor and a typo.
        [
            "DROGARIA AURORA",
            "Aurora Farmácia Centro",
            "PAG*AURORA LTDA",
            "DROGARIA AURORRA 12",
        ],
        # One business in two categories, with the same customers.
        ["POSTO HORIZONTE", "BAR HORIZONTE"],
        ["CASA SOL NASCENTE", "SOL NASCENTE - CASA"],
        # Short, numeric and non-Latin names.
        ["OI CENTRO", "PAG*OI LTDA"],
        ["C&A CENTRO 031", "C&A LTDA"],
        ["FARMACIA 99", "99 LTDA"],
        ["BAR 東京", "東京 CENTRO"],
        # Two businesses that share a surname, and two that share only a misspelled business type.
        ["POSTO PEREIRA"],
        ["BAR PEREIRA"],
        ["DROGARI VENTANIA"],
        ["DROGARI CALMARIA"],
        ["123"],
        ["456"],
        *([name] for name in unrelated_names),
    ]
    transactions = [
        transaction(
            merchant=name,
            category="Combustível" if "POSTO" in name else "Outros",
            holder=f"CLIENTE {business_id} {customer_id}",
        )
        for business_id, names in enumerate(businesses)
        for name in names
        for customer_id in range(3)
    ]
    transactions.append(
        transaction(merchant="DROGARIA AURORA", card_id=None, category_id=None)
    )

    actual = resolve_merchant_brands(make_star(spark, transactions)).collect()
    brand_groups = {
        frozenset(b.merchant for b in actual if b.brand_id == a.brand_id)
        for a in actual
    }
    assert brand_groups == set(map(frozenset, businesses))
    [merchant_row] = (row for row in actual if row.merchant == "PAG*AURORA LTDA")
    assert merchant_row.core == "AURORA"
    assert (merchant_row.brand_name, merchant_row.brand_total) == (
        "DROGARIA AURORA",
        130,
    )
