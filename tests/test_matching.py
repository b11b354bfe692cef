from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations_with_replacement, permutations
from os.path import commonprefix
from random import Random

import pytest

from tendermill.matching import precedents, queries
from tendermill.matching.buyers import resolve_buyers
from tendermill.matching.catalogue import build_product_catalogue
from tendermill.matching.precedents import find_precedents
from tendermill.matching.reissues import reissue_chains
from tendermill.matching.typos import group_spelling_variants
from tendermill.statements import load_statement
from tests.support.compare import expected_rows, run_sql, collect_sorted_tuples
from tests.support.graphs import reference_components, group_nodes_by_label
from tests.support.tables import at, make_store_rows, make_df, record


def _make_tenders_df(spark, *records):
    return make_df(spark, "tender_store", make_store_rows(*records))


def _timestamp_at_day(day_offset: int, hours: int = 0):
    return at("2025-06-01") + timedelta(days=day_offset, hours=hours)


def test_resolves_buyers_transitively_through_shared_units(spark):
    names = {
        "1-1": "b",
        "1-2": "c",
        "2-1": "c",
        "2-2": "a",
        "3-1": "a",
        "4-1": "d",
        "-1": "e",
        "5": "e",
        "3-2": "",
    }
    tenders = _make_tenders_df(
        spark, *(record(tender_id, organism=name) for tender_id, name in names.items())
    )
    assert collect_sorted_tuples(resolve_buyers(tenders)) == [
        ("a", "a", 2, 3, 3),
        ("b", "a", 1, 3, 3),
        ("c", "a", 2, 3, 3),
        ("d", "d", 1, 1, 1),
    ]


def test_reissues_chain_by_name_or_products_within_sixty_days(spark):
    tenders = _make_tenders_df(
        spark,
        record("first", tender_name="x", publish_date=_timestamp_at_day(0)),
        record(
            "same name",
            "a",
            "b",
            "c",
            tender_name="x",
            publish_date=_timestamp_at_day(60, hours=23),
        ),
        record(
            "same products", "c", "b", "a", "a", "", publish_date=_timestamp_at_day(120)
        ),
        record("too late", "a", "b", "c", publish_date=_timestamp_at_day(181)),
        record(
            "other buyer",
            tender_name="x",
            publish_date=_timestamp_at_day(1),
            organism="posta",
        ),
        record(
            "few products", "a", "b", publish_date=_timestamp_at_day(1), tender_name=""
        ),
        record(
            "few products too",
            "a",
            "b",
            publish_date=_timestamp_at_day(1),
            tender_name="",
        ),
    )
    assert collect_sorted_tuples(reissue_chains(tenders)) == [
        ("first", "first", 1, 3),
        ("same name", "first", 2, 3),
        ("same products", "first", 3, 3),
    ]


def _reference_is_linked(first: str, second: str) -> bool:
    same_digits = [c for c in first if c in "0123456789"] == [
        c for c in second if c in "0123456789"
    ]
    prefix_length = len(commonprefix([first, second]))
    a = first[prefix_length:]
    b = second[prefix_length:]
    return (
        min(len(first), len(second)) >= 8
        and same_digits
        and (a[1:] in (b, b[1:]) or a == b[1:])
    )


def test_variant_groups_match_brute_force(spark):
    rng = Random(3)
    texts = set()
    # Cover lengths around the minimum for matching and around the block boundaries of long texts.
    for length in (7, 8, 9, 62, 63, 64, 65, 127, 128, 129, 1000):
        for _ in range(6):
            text = "".join(rng.choices("ab1😀 ", k=length))
            for _ in range(6):
                texts.add(text)
                position = min(
                    len(text),
                    rng.choice(
                        [0, 62, 63, 64, 127, 128, rng.randrange(length), length]
                    ),
                )
                inserted = rng.choice(["", "a", "😀", "2", "xy"])
                text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
    edges = [
        pair
        for pair in combinations_with_replacement(texts, 2)
        if pair[0] == pair[1] or _reference_is_linked(*pair)
    ]

    result_df = group_spelling_variants(_make_tenders_df(spark, record("1", *texts)))
    assert group_nodes_by_label(
        collect_sorted_tuples(result_df, "description", "usual_spelling")
    ) == reference_components(edges)


def _assert_one_valid_precedent_per_tender(
    result_df, similarities: dict[tuple[str, str], float]
) -> None:
    rows = collect_sorted_tuples(result_df)
    assert rows and [row[0] for row in rows] == sorted(
        {tender_id for tender_id, _ in similarities}
    )
    for tender_id, precedent_id, similarity in rows:
        assert similarity == pytest.approx(similarities[tender_id, precedent_id])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_precedent_search_has_full_recall_on_generated_data(spark, data_root, size):
    data_dir = f"{data_root}/{size}"
    reference_rows = expected_rows(data_dir, "all_precedents")
    similarities = {
        (row["tender_id"], row["precedent_id"]): row["similarity"]
        for row in reference_rows
    }
    _assert_one_valid_precedent_per_tender(
        queries.similar_past_tenders(spark, data_dir), similarities
    )


def _assert_precedents_match_brute_force(
    spark, product_sets: dict[str, set], publish_days: dict[str, int], threshold
) -> None:
    similarities = {}
    for later_id, earlier_id in permutations(
        [tender_id for tender_id in product_sets if len(product_sets[tender_id]) >= 5],
        2,
    ):
        jaccard = Fraction(
            len(product_sets[later_id] & product_sets[earlier_id]),
            len(product_sets[later_id] | product_sets[earlier_id]),
        )
        if publish_days[earlier_id] < publish_days[later_id] and jaccard >= threshold:
            similarities[later_id, earlier_id] = float(jaccard)
    records = (
        record(
            tender_id,
            *map(str, products),
            publish_date=_timestamp_at_day(publish_days[tender_id]),
        )
        for tender_id, products in product_sets.items()
    )
    _assert_one_valid_precedent_per_tender(
        find_precedents(_make_tenders_df(spark, *records), threshold), similarities
    )


def test_precedent_search_has_full_recall_in_large_near_duplicate_cluster(spark):
    rng = Random(5)
    product_sets = {
        str(i): {*rng.sample(range(12), 10), *rng.sample(range(12, 40), 2)}
        for i in range(900)
    }
    publish_days = {tender_id: rng.randrange(300) for tender_id in product_sets}
    _assert_precedents_match_brute_force(
        spark, product_sets, publish_days, Fraction(7, 10)
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_precedent_search_has_full_recall_near_threshold(spark, threshold):
    rng = Random(4)
    product_sets = {}
    for cluster_id in range(90):
        size = rng.choice([4, 5, 6, 7, 8, 10, 11, 15, 16, 17, 23, 33, 70, 300])
        catalogue = range(size * 3)
        base_products = rng.sample(catalogue, size)
        for variant_id in range(4):
            sampled_products = rng.sample(
                base_products, size - rng.randint(0, size * 3 // 10)
            )
            product_sets[f"{cluster_id}-{variant_id}"] = {
                *sampled_products,
                *rng.sample(catalogue, rng.randint(0, size // 5)),
            }
    publish_days = {tender_id: rng.randrange(4) for tender_id in product_sets}
    _assert_precedents_match_brute_force(spark, product_sets, publish_days, threshold)


def test_dissimilar_tenders_from_shared_catalogue_yield_few_candidate_pairs(
    spark, monkeypatch
):
    rng = Random(6)
    candidate_counts = []
    original_candidates = precedents._candidates

    def spy_candidates(*args):
        candidate_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(precedents, "_candidates", spy_candidates)
    records = [
        record(
            str(n),
            *map(str, rng.sample(range(60), 20)),
            publish_date=_timestamp_at_day(0, n),
        )
        for n in range(2000)
    ]
    assert find_precedents(_make_tenders_df(spark, *records)).isEmpty()
    assert sum(candidate_counts) < 10 * len(records)


def test_catalogue_generalizes_to_out_of_vocabulary_products_and_attributes(spark):
    names = [
        "yerba mate",
        "quinoa roja",
        "soga trenzada",
        "barniz marino",
        "grapa galvanizada",
        "vela aromatica",
    ]
    suffixes = [
        "",
        " 250 g",
        " 2 l, marca andes",
        " caja x 24",
        " modelo 77",
        " 3 pulgadas",
        " 120 w",
        " de 40 cm",
    ]
    suffixes += [" talla 42", " 15 yardas"]
    descriptions = [name + suffix for name in names for suffix in suffixes]
    catalogue = build_product_catalogue(
        _make_tenders_df(spark, record("1", *descriptions))
    )
    product_ids = dict(collect_sorted_tuples(catalogue, "description", "product_id"))
    assert len({product_ids[name] for name in names}) == len(names)
    assert sum(
        product_ids[name + suffix] == product_ids[name]
        for name in names
        for suffix in suffixes
    ) >= 0.8 * len(product_ids)


def test_catalogue_merges_description_brand_and_pack_variants_but_not_distinct_products(
    spark,
):
    boilerplate = ". el precio incluye flete."
    groups = [
        [
            "arroz integral",
            "arroz integral 1,5 kg, marca sur",
            "arroz integral pack x 12 ref. 3012",
            f"arroz integral 500 g{boilerplate}",
            "arroz intexral 5 kg",
            "integral arroz",
        ],
        ["arroz integral. precocido y sin gluten"],
        ["guantes de nitrilo talla m", f"guante nitrilo caja x 100{boilerplate}"],
        ["arena", f"arena 1 m3{boilerplate}"],
        ["avena", "avena 1 kg"],
        ["12345"],
        ["67890"],
    ]
    catalogue = build_product_catalogue(
        _make_tenders_df(
            spark, record("1", *(text for group in groups for text in group))
        )
    )
    assert group_nodes_by_label(
        collect_sorted_tuples(catalogue, "description", "product_id")
    ) == sorted(map(sorted, groups))

    attributes_df = catalogue.filter("brand IS NOT NULL OR pack_count = 12")
    assert collect_sorted_tuples(
        attributes_df,
        "product_name",
        "family",
        "brand",
        "pack_count",
        "pack_amount",
        "pack_unit",
    ) == [
        ("arroz integral", "arroz", None, 12, None, None),
        ("arroz integral", "arroz", "sur", None, 1500.0, "g"),
    ]


def test_catalogue_pairwise_precision_and_recall_against_held_out_product_codes(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    labeled_rows = run_sql(
        data_dir,
        f"SELECT description, mode(codigo_onu) AS code FROM ({load_statement('normalize_text')}) "
        "JOIN tender_lines USING (snapshot_id, sheet_row) WHERE length(codigo_onu) = 8 GROUP BY description",
    )
    product_ids = dict(
        collect_sorted_tuples(
            queries.match_equivalent_products(spark, data_dir),
            "description",
            "product_id",
        )
    )
    labels = [
        (product_ids[row["description"]], row["code"])
        for row in labeled_rows
        if row["description"] in product_ids
    ]

    def count_pairs(keys):
        return sum(count * (count - 1) for count in Counter(keys).values())

    true_positives = count_pairs(labels)
    assert true_positives >= 0.9 * count_pairs(product_id for product_id, _ in labels)
    assert true_positives >= 0.9 * count_pairs(code for _, code in labels)
