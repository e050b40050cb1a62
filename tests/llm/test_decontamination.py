"""Tests for detecting copied and re-parameterised benchmark questions, using synthetic data."""

import re

from ledgerspark.llm import decontamination, queries
from ledgerspark.llm.corpus import SCHEMAS, read_table
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text

QUESTION = (
    "{0} walks {2} {4} to school and {1} cycles {3} {4} to the market. "
    "How much farther than {0} does {1} travel if {5} goes there and back again?"
)
ITEM = QUESTION.format("Tom", "Lena", 3, 5, "km", "she")
VARIANT = QUESTION.format("Mary Ann", "Bob", "1,200.5", "twenty-one", "miles", "he")


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["benchmark"])


def collect_findings(spark, texts, items):
    findings_df = decontamination.find_contamination(
        documents(spark, texts), make_benchmark(spark, items)
    )
    return sorted(findings_df.collect())


def test_detects_copies_and_variants(spark):
    texts = [
        f"{generate_text(1, 50)} {ITEM} {generate_text(2, 50)}",
        VARIANT,
        ITEM.upper().replace(" ", "!!\n"),
        f"Said Someone {ITEM.lower()}",
        VARIANT.replace("How much", "Now tell how much"),
        f"{VARIANT} {QUESTION.format('Ida', 'Jo', 1, 2, 'm', 'he')}",
        " ".join(ITEM.split()[8:]),
    ]
    findings = collect_findings(spark, texts, [(7, ITEM), (8, generate_text(9, 30))])
    assert [row.item_id for row in findings] == [7] * len(texts)
    assert [row[3:] for row in findings[:2]] == [(29, 0), (29, 8)]


def test_inconsistent_slots_and_short_overlaps_are_not_flagged(spark):
    texts = [
        VARIANT.replace("than Mary Ann does Bob", "than Carl does Dora"),
        QUESTION.format("Ida", "Ida", 1, 2, "m", "he").replace("2 m", "2 kg"),
        f"{generate_text(1, 20)} travel if she goes there and back again {generate_text(2, 20)}",
        "Tom 3 km Lena 5 km Bob 7 kg Ida 9 days",
    ]
    items = [(7, ITEM), (8, "Al 1 m Bo 2 m Cy 3 m Di 4 m")]
    assert [row[1:] for row in collect_findings(spark, texts, items)] == [
        (False, None, 0, 0)
    ] * 4


def test_short_items_require_full_match_and_ties_use_lowest_item_id(spark):
    items = [(5, ITEM), (3, VARIANT), (3, VARIANT), (9, "what comes after the rain")]
    items += [(1, None), (2, ""), (4, "the rain"), (None, generate_text(3, 20))]
    texts = [
        ITEM,
        "So, what comes after the rain? Sun.",
        "what comes after the snow",
        generate_text(3, 25),
    ]
    findings = collect_findings(spark, texts, items)
    assert [row[1:3] for row in findings] == [
        (True, 3),
        (True, 9),
        (False, None),
        (True, None),
    ]


def test_detects_copies_of_number_heavy_items(spark):
    recipe = (
        "Mix {} cups flour, {} g salt, {} ml milk, {} g butter, {} g yeast, {} ml oil"
    )
    bread = recipe.format(2, 3, 200, 50, 10, 5)
    buns = recipe.format(4, 6, 400, 90, 20, 8)
    items = [(1, bread), (2, buns), (3, "12 + 30 - 2 = 40"), (4, "7 km")]
    expected = {
        f"{generate_text(1, 30)} {bread} {generate_text(2, 30)}": (1, 19),
        buns.upper(): (2, 19),
        recipe.format(9, 9, 9, 9, 9, 9): (None, 0),
        "Task 1: 12 + 30 - 2 = 40 (5 points)": (3, 4),
        "Task 1: 13 + 30 - 2 = 41 (5 points)": (None, 0),
        "7 km": (4, 2),
        "we walked 7 km today": (None, 0),
    }
    assert [row[2:4] for row in collect_findings(spark, list(expected), items)] == list(
        expected.values()
    )


def test_drop_contaminated_handles_skewed_item(spark, as_if_large):
    docs = documents(
        spark,
        [generate_text(n, 20) + ("" if n % 3 else f" {VARIANT}") for n in range(600)],
    )
    clean_df = decontamination.drop_contaminated(
        docs, make_benchmark(spark, [(1, ITEM)])
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        n for n in range(600) if n % 3
    ]


def test_shared_preamble_does_not_cause_join_explosion(spark, monkeypatch):
    preamble, captured_hits = generate_text(1, 14), []
    items = [
        (item_id, f"{preamble} {generate_text(item_id, 20, 'ba do gi lu')}")
        for item_id in range(2, 300)
    ]
    texts = [f"{preamble} {generate_text(seed, 20)}" for seed in range(2, 100)]
    original = decontamination._passages
    monkeypatch.setattr(
        decontamination,
        "_passages",
        lambda hits, size: captured_hits.append(hits) or original(hits, size),
    )
    findings = collect_findings(spark, [*texts, items[-1][1]], items)
    assert [row[2:4] for row in findings] == [(2, 14)] * len(texts) + [(299, 34)]
    assert captured_hits[0].select("text_key", "item_id").distinct().count() < 2 * len(
        texts
    )


def test_contamination_query_matches_brute_force_search(spark, small_data, small_texts):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    items = read_table(spark, small_data, "benchmark").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    findings_df = queries.benchmark_contamination(spark, small_data).select(
        "doc_id", "contaminated"
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in small_texts.items()
    }
    assert dict(findings_df.collect()) == expected and any(expected.values())


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    leaked_texts = [
        generate_text(1, 60_000)[-200:],
        generate_text(4, 20),
        generate_text(7, 20),
    ]
    benchmark_df = make_benchmark(spark, list(enumerate(leaked_texts, start=1)))
    findings_df = decontamination.find_contamination(odd_docs, benchmark_df).select(
        "doc_id", "item_id"
    )
    expected = [
        (row[0], {7: 1, 20: 2, None: 3}.get(row[0])) for row in make_edge_case_rows()
    ]
    assert sort_rows(findings_df.collect()) == sort_rows(expected)
    assert decontamination.find_contamination(no_docs, benchmark_df).collect() == []
    clean_df = decontamination.drop_contaminated(odd_docs, make_benchmark(spark, []))
    assert sort_rows(clean_df.collect()) == sort_rows(odd_docs.collect())
