"""Credentials, chat turns and repeated passages in these tests are made up."""

import random
import re
import time
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from changeloom.llm import chat, decontamination, language, neardup, passages, quality, secrets

ODD = [(None, "a row without an id " * 9), (1, None), (2, ""), (3, " \n "), (3, " \n "), (4, "word"), (5, "é" * 50_000)]
DOCS = "doc_id long, text string"


def words(n, seed):
    pick = random.Random(seed)
    return [f"w{pick.randrange(400)}" for _ in range(n)]


@pytest.mark.parametrize("similarity", [80, 85])
def test_near_duplicates_equal_the_links_of_all_pairs(spark, similarity):
    base, pick, rows = words(150, 0), random.Random(2), []
    for k in range(250):
        text = list(base) if k % 3 else words(pick.randint(0, 40), k) + base[:40]
        for _ in range(pick.choice([0, 1, 2, 3, 4, 5, 8])):
            text[pick.randrange(len(text))] = f"w{pick.randrange(400)}"
        rows.append((k, " ".join(text)))
    sets = {k: frozenset(tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)) for k, t in rows}
    least = {k: k for k in sets}
    for _ in range(12):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = neardup.group_documents(spark.createDataFrame(rows, DOCS), similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), least[k]) for k in sets}


def test_the_pipeline_drops_copies_that_share_four_fifths(spark):
    base = [f"word{k}" for k in range(100)]
    near = [*base[:30], "other", *base[31:70], "other", *base[71:]]  # 86 of 106 shingles are in both
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(near))], DOCS)
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_odd_rows_and_empty_tables_have_defined_results(spark):
    for rows in (ODD, []):
        docs = spark.createDataFrame(rows, DOCS)
        items = spark.createDataFrame([(1, None), (2, "word"), (None, "")], "item_id long, text string")
        for found in (neardup.group_documents(docs), quality.judge_documents(docs), secrets.scan_documents(docs),
                      decontamination.match_documents(docs, items),
                      language.identify_documents(docs.selectExpr("*", "'xx' AS lang"))):
            assert Counter(r.doc_id for r in found.collect()) == Counter(k for k, _ in rows)
        assert passages.repeated_passages(docs).filter("doc_id <> 5").count() == 0


def test_filters_keep_columns_with_clashing_names(spark):
    text = "the cat and the dog went to the house of " + " ".join(words(30, 1))
    docs = spark.createDataFrame([(1, text, 1, 2, 3)], DOCS + ", spans int, _words int, row int")
    items = spark.createDataFrame([(1, "nothing of this")], "item_id long, text string")
    for kept in (quality.keep_good(docs), neardup.keep_one_of_each(docs), secrets.redact_documents(docs),
                 decontamination.drop_contaminated(docs, items)):
        assert kept.columns == docs.columns and kept.collect() == docs.collect()


def test_benchmark_phrases_mark_the_words_that_a_plain_search_marks(spark):
    rows = [(k, " ".join(words(60, k) + (words(25, "item")[k % 12:] if k % 4 == 0 else []))) for k in range(60)]
    items = [(1, " ".join(words(25, "item"))), (2, "w1 w2"), (3, "W3")]
    phrases = defaultdict(set)
    for item, text in items:
        split = text.lower().split()
        for k in range(max(len(split) - 10, 0) + 1):
            phrases[tuple(split[k:k + 10])].add(item)
    want = set()
    for doc, text in rows:
        split, hit, found = text.split(), set(), set()
        for phrase, own in phrases.items():
            for k in range(len(split) - len(phrase) + 1):
                if tuple(split[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found |= own
        want.add((doc, len(split), len(hit), len(found)))
    found = decontamination.match_documents(spark.createDataFrame(rows, DOCS),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.n_words, r.n_hit, r.n_items) for r in found.collect()} == want


def test_secrets_are_found_and_prose_is_left_alone():
    key = "q8Zr2Lw9Xk4Tn7Vb1Mc6Yd3Hf5Gs0Jp"
    assert [secrets.KINDS[k] for _, k, _ in secrets.find_secrets(f"password: hunter22 and {key}")] == ["assign", "entropy"]
    assert secrets.find_secrets("incomprehensibilities of counterrevolutionaries /usr/share/dictionaries/words") == []
    assert secrets.redact(f"a {key} b", "[x]") == "a [x] b"


@pytest.mark.parametrize("alphabet", ["0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
                                      "abcdefghijklmnopqrstuvwxyz0123456789"])
def test_random_keys_of_each_alphabet_are_masked(alphabet):
    pick = random.Random(alphabet)
    for size, least in ((20, 960), (32, 990), (40, 990)):  # some base32 keys have no digit, like words
        keys = ["".join(pick.choices(alphabet, k=size)) for _ in range(1000)]  # made up for the test
        assert sum(secrets.redact(f"see {key} there", "[x]") == "see [x] there" for key in keys) >= least


def test_long_words_and_numbers_are_no_keys():
    for text in ("COUNTERREVOLUTIONARIES2024", "2024incomprehensibilities", "12345678901234567890123", "0" * 22 + "A",
                 "ANTIDISESTABLISHMENTARIANISM", "/usr/share/dictionaries/words", "the-history-of-the-long-road"):
        assert secrets.find_secrets(f"see {text} there") == []


def test_chat_examples_read_back(spark):
    turns = [(1, 0, "user", "\\### </turn> <turn x>"), (1, 1, "assistant", "\n</turn>\n\\"), (1, 2, "user", None),
             (1, 3, "assistant", "b"), (1, 4, "a\nb", "end"), (2, None, None, None)]
    examples = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {(r.conv_id, r.example): r for r in examples.collect()}
    assert len(rows) == 4
    last = rows[1, 2]
    assert chat.parse_turns(last.text) == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    reply = rows[1, 0]
    assert chat.unescape(reply.text[reply.loss_start:reply.loss_end]) == "\n</turn>\n\\"


def test_a_passage_is_found_whatever_stands_before_it(spark):
    passage = " ".join(words(120, "shared"))
    rows = [(k, " ".join(words(30 + k, k)) + " " + passage) for k in range(8)] + [(9, " ".join(words(200, 99)))]
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    text = dict(rows)
    assert {r.doc_id for r in found} == set(range(1, 8))
    # The first document has the passage's beginning, which may lie before the shared words.
    assert all(r.first_doc_id < r.doc_id and text[r.doc_id][r.start:r.start + 16] in text[r.first_doc_id] for r in found)


def test_passages_of_51_words_are_found_whole(spark):
    shared = [" ".join(words(51, f"shared {k}")) for k in range(100)]
    rows = [(k + 100 * copy, " ".join([*words(40 + k, f"{k} {copy} a"), "é" * (1 + copy), passage, "ü" * (1 + copy),
                                       *words(30, f"{k} {copy} b")]))
            for k, passage in enumerate(shared) for copy in range(2)]
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    text = dict(rows)
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(k + 100, k) for k in range(100)} and len(found) == 100
    # The letters at either end stand in both documents, at different numbers.
    assert all(text[r.doc_id][r.start:r.end] == f"é {shared[r.first_doc_id]} ü" for r in found)


def test_held_out_languages_are_predicted(spark):
    kinds = {"aa": "the and that with have this", "bb": "der und das mit haben dies"}
    rows = [(k, " ".join(random.Random(k).choices(kinds[lang].split(), k=12)), lang)
            for k, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    found = language.identify_documents(docs).join(docs, "doc_id").filter("held_out")
    assert found.count() > 10 and found.filter("lang_pred = lang").count() >= 0.95 * found.count()
    assert re.fullmatch("und", language.identify_documents(docs.selectExpr("doc_id", "'12' AS text", "lang")).first()[2])


def test_a_million_digits_are_scanned_in_linear_time():
    start = time.process_time()
    assert secrets.find_secrets("7" * 1_000_000 + "a1a") is not None
    assert time.process_time() - start < 20
