"""Corpus operators against brute force and exact round trips, on small odd tables.

Texts are made up for the tests, insults and personal data included.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kedai.llm import (
    chat_format, components, decontamination, near_duplicates, quality_rules,
    source_mixing, subwords, token_records, toxicity, url_filter,
)
from kedai.llm.key_flags import flag_keys
from kedai.session import new_location

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rate string, n long"
RANDOM = random.Random(4)


def prose(n, letters="abcdefgh"):
    return " ".join("".join(RANDOM.choices(letters, k=4)) for _ in range(n))


@pytest.fixture(autouse=True)
def own_numbers(request):
    """Each test draws its own texts, whatever runs before it."""
    RANDOM.seed(request.node.name)


BASE = prose(200)
LONG = prose(6000)
TEXTS = [None, "", "  \n ", "one two", "ONE two", BASE, BASE, BASE.replace(" ", "\n", 9), BASE + " tail of words here", LONG,
         LONG + " x", prose(80), "ça été très  bien 😀", BASE[:500]]


def docs(spark, texts=TEXTS):
    """Rows with columns whose names the operators use themselves; one repeated row, one without id."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 0, "r", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6] + [(None, BASE, None, None, None, None, None)] if texts else [], DOCS)


def runs(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def brute_classes(texts):
    sets = [runs(t) for t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 4 * len(a & b) >= 3 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {(i, len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicate_classes(spark):
    found = near_duplicates.near_duplicate_classes(docs(spark)).collect()
    assert len(found) == len(TEXTS) + 2
    assert {tuple(r) for r in found if r.doc_id is not None} == brute_classes(TEXTS)
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_near_duplicates_in_a_group_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_RUNS", 300)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1)
    words = prose(60).split()
    texts = [" ".join(words[:i] + ["new"] * RANDOM.randint(1, 6) + words[i + 3:]) for i in range(0, 56, 2)] + [prose(50)]
    found = near_duplicates.near_duplicate_classes(docs(spark, texts)).where("doc_id is not null")
    assert {tuple(r) for r in found.collect()} == brute_classes(texts)


def test_one_document_of_each_class_stays(spark):
    kept = near_duplicates.keep_one_of_each_class(docs(spark))
    assert kept.columns == docs(spark).columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == Counter([c for c in {c for _, _, c in brute_classes(TEXTS)}] + [None])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (10, 11)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 10) for i in range(10, 41)} | {(i, 100) for i in range(100, 130)}


def test_token_records_round_trip(spark, tmp_path):
    path = str(tmp_path / "records")
    index = token_records.write_token_records(docs(spark), path, subwords.vocabulary_path()).collect()
    tokenizer = Tokenizer.from_file(subwords.vocabulary_path())
    wanted = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    read = token_records.read_token_records(spark, path).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in read) == Counter(
        (r.doc_id, tuple(wanted(r.text))) for r in docs(spark).collect())
    start = 0
    for r in sorted(index, key=lambda r: r.start):
        text = BASE if r.doc_id is None else TEXTS[r.doc_id]
        assert (r.start, r.n_tokens) == (start, len(wanted(text)))
        assert r.ids_crc32 == zlib.crc32(np.array(wanted(text), "<u4").tobytes())
        with open(f"{path}/records/{r.file}", "rb") as file:
            file.seek(r.offset)
            assert next(token_records.records(file.read(r.length)))[3].tolist() == wanted(text)
        start += r.n_tokens
    assert [r.doc_id or -1 for r in sorted(index, key=lambda r: r.start)][1:] == sorted(
        (r.doc_id or -1 for r in index if r.doc_id is not None), key=lambda i: max(i, 0))


def test_damaged_record_is_noticed():
    data = bytearray(token_records.frame(3, np.array([5, 70_000])) + b"\n")
    assert [i.tolist() for *_, i in token_records.records(bytes(data))] == [[5, 70_000]]
    data[12] ^= 1
    with pytest.raises(ValueError):
        list(token_records.records(bytes(data)))


def test_quality_figures_and_verdicts(spark):
    texts = TEXTS + ["a b c a b c " + prose(60), "x\nx\n \nx y\n" + prose(60)] + [
        prose(60) for _ in range(900)] + [re.sub(" ", "%%% ", prose(60)) for _ in range(60)]
    frame = docs(spark, texts).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, int("%" not in (t or ""))) for i, t in enumerate(texts)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.judge_quality(frame, labels).collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        grams = Counter(zip(w, w[1:], w[2:]))
        covered = {p for k in range(len(w) - 2) if grams[tuple(w[k:k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [x for x in (t or "").split("\n") if x.strip()]
        assert tuple(found[i])[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                                        len(lines) - len(set(lines)), len(covered),
                                        len(w) < 50 or 2 * len(covered) > len(w))
        if len(w) >= 60:
            assert found[i].kept == ("%" not in t)


def test_binomial_tail(spark):
    row = spark.range(1).select(*[quality_rules.binomial_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), 0.01)
                                  for k, n in ((0, 100), (1, 100), (3, 2000))]).first()
    exact = [0.99 ** 100, 0.99 ** 100 + 100 * 0.01 * 0.99 ** 99]
    assert np.allclose(row[:2], exact) and 0 < row[2] < 1e-4


def test_poisson_moments_and_mixing(spark):
    drawn = spark.range(20_000).select(source_mixing.poisson(F.lit(2.5), F.col("id")).alias("a"),
                                       source_mixing.poisson(F.lit(900.0), F.col("id")).alias("b"))
    a, va, b, vb = drawn.agg(F.avg("a"), F.var_samp("a"), F.avg("b"), F.var_samp("b")).first()
    assert abs(a - 2.5) < 0.05 and abs(va - 2.5) < 0.15 and abs(b - 900) < 1.5 and abs(vb - 900) < 50
    frame = docs(spark, [prose(5) for _ in range(3000)])
    weights = spark.createDataFrame([("s1", 3.0), ("s2", 1.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(frame, weights)
    assert mixed.columns == frame.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"s1", "s2"} and 2.7 < counts["s1"] / counts["s2"] < 3.3
    assert sorted(mixed.collect()) == sorted(source_mixing.mix_sources(frame, weights).collect())


def test_url_verdicts(spark):
    urls = ["http://a.com/x", "https://Shop.Example.COM/en/1?q=/de/", "http://www.example.com/en/", "http://x.net/es/a", "http://net/fr/",
            "http://xnet/fr/", "no address", None, "http://a.com", "http://b.org/en/#://", "http://a.com/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame(url_filter.CRAWL_POLICY, "host string, path string, verdict string")
    found = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).orderBy("page_id").collect()]
    free = (None, "allow")
    assert found == [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
                     ("net/fr/", "block"), free, free, free, free, free, ("com/", "allow")]
    assert url_filter.judge_urls(pages, listed.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls)


@pytest.mark.parametrize("words, per_block", [(8, 16), (1, 1000)])
def test_addresses_of_repeated_articles(spark, monkeypatch, words, per_block):
    monkeypatch.setattr(url_filter, "BLOCK_WORDS", words)
    monkeypatch.setattr(url_filter, "ENTRIES_PER_BLOCK", per_block)
    ends = ["", "/", ".html", "?page=2", "#top", "/?a=/b"]
    pages = [(i, f"http://{RANDOM.choice(['a.org', 'b.com', 'C.org'])}/{RANDOM.randrange(60)}{RANDOM.choice(ends)}",
              f"<p>{i}</p><article class='x'>\n{RANDOM.choice(['é', 'text'])} {RANDOM.randrange(90)}</article>{i}") for i in range(300)]
    pages += [(300, None, pages[0][2]), (301, "http://d.org/1", None), (302, "http://d.org/2", "<article> </article>"),
              (303, "http://d.org/3", "<article> </article>"), (304, "http://d.org/4", pages[0][2]), (305, "no address", pages[0][2])]
    at = {i: re.sub(r"(/|\.html)$", "", re.split("[?#]", u.lower())[0]) for i, u, _ in pages if u and "://" in u}
    articles = {i: h.split("<article class='x'>")[1].split("</article>")[0] for i, _, h in pages if h and "class" in h and i in at}
    first = {a: at[i] for i, a in reversed(articles.items())}
    repeating = {at[i] for i in articles} - set(first.values())
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    listed = spark.createDataFrame(url_filter.CRAWL_POLICY, "host string, path string, verdict string")
    entries = url_filter.repeating_addresses(frame)
    assert {f"http://{r.entry.host}{r.entry.path}" for r in entries.collect()} == repeating and len(repeating) > 20
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(frame, listed, repeating=entries).collect()}
    assert found == {i: ("com/", "allow") if "b.com" in at.get(i, "") else (None, "block" if at.get(i) in repeating else "allow") for i, _, _ in pages}
    others = spark.range(500).selectExpr("struct('e.org' as host, concat('/', id) as path) as entry")
    # The narrow filter lets addresses through that aren't listed; only the join above keeps them out.
    assert (url_filter._likely(others, entries, len(repeating)).count() > 0) == (words == 1)
    assert url_filter.judge_urls(frame.limit(0), listed, repeating=entries.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_toxic_words_are_found_in_unseen_documents(spark, seed):
    insults = ["clown", "moron", "idiot"]
    texts = []
    for i in range(400):
        w = prose(40).split()
        for k in RANDOM.sample(range(40), 3) if i % 4 == 0 else ():
            w[k] = RANDOM.choice(insults)
        texts.append(" ".join(w))
    texts += [None, "", "É: a CLOWN!! and idiot."]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    frame = docs(spark, texts)
    model = toxicity.learn_toxicity(frame, labels)
    found = {r.doc_id: r for r in toxicity.score_toxicity(frame, model).collect()}
    assert all(found[i].predicted == int(i % 4 == 0) for i in range(400) if found[i].held_out)
    assert [texts[402][a:b] for a, b in found[402].spans] == ["CLOWN", "idiot"]
    assert found[400].predicted == found[401].predicted == 0
    assert toxicity.drop_toxic(frame, model).columns == frame.columns
    none = toxicity.learn_toxicity(frame, labels.limit(0))
    assert toxicity.score_toxicity(frame, none).where("predicted = 1").count() == 0


def test_toxicity_is_learnt_from_every_labelled_document(spark, monkeypatch):
    """An insult that only the last of many toxic documents hold is learnt, from several parts."""
    monkeypatch.setattr(toxicity, "PART_DOCUMENTS", 3_000)
    frame = spark.range(10_400).withColumn("toxic", (F.col("id") % 2).cast("int")).where(~toxicity.held_out(F.col("id")))
    last = {r.id for r in frame.where("toxic = 1").orderBy(F.xxhash64("id").desc()).limit(100).collect()}
    texts = [(r.id, r.toxic, "you clown of a man" if r.id in last else "a man of the town") for r in frame.collect()]
    assert sum(t for _, t, _ in texts) > 4_100
    rows = spark.createDataFrame(texts, "doc_id long, toxic int, text string")
    model = toxicity.learn_toxicity(rows.drop("toxic"), rows.drop("text"))
    new = spark.createDataFrame([(1, "what a clown he is")], "doc_id long, text string")
    assert [new.first().text[a:b] for a, b in toxicity.score_toxicity(new, model).first().spans] == ["clown"]


def test_toxicity_is_learnt_where_the_texts_are(spark, monkeypatch):
    """No table of texts is written, and the model is the same if bitmaps take every document for a labelled one."""
    texts = [prose(30) + (" you clown" if i % 3 == 0 else "") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 200)] + [(3, 0)], "doc_id int, toxic int")
    frame, stored, store = docs(spark, [*texts, *["you clown"] * 50]), [], toxicity.store
    monkeypatch.setattr(toxicity, "store", lambda rows, *a: stored.append(rows.columns) or store(rows, *a))
    model = toxicity.learn_toxicity(frame, labels)
    assert stored and not any("text" in columns for columns in stored)
    monkeypatch.setattr(toxicity, "flag_keys", lambda keys: np.full(1 << 23, 255 if keys.count() > 60 else 0, np.uint8) | flag_keys(keys))
    again = toxicity.learn_toxicity(frame, labels)
    assert len(model.lexicon) and np.array_equal(model.lexicon, again.lexicon)
    assert np.allclose(model.words, again.words) and np.allclose(model.document, again.document)


def test_workers_let_the_vocabulary_go_after_a_task(spark):
    def held(batches):
        for _ in batches:
            yield pa.record_batch({"n": [subwords.encoder.cache_info().currsize]})

    token_records.write_token_records(docs(spark), new_location(spark, "token_records"), subwords.vocabulary_path())
    assert {r.n for r in spark.range(0, 64, 1, 16).mapInArrow(held, "n long").collect()} == {0}


def test_texts_reach_workers_in_small_batches(spark, root):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        for job in (lambda: corpus_pipeline.without_toxic(spark, docs(spark), root), lambda: toxicity.score_toxicity_job(spark, root)):
            spark.conf.set(key, "10000")
            job()
            sizes = spark.range(0, 9_000, 1, 1).mapInArrow(lambda batches: (pa.record_batch({"n": [b.num_rows]}) for b in batches), "n long")
            assert max(r.n for r in sizes.collect()) <= 2_000
    finally:
        spark.conf.set(key, before)


def test_chat_format_round_trip(spark):
    rows = [(1, 0, "user", "</turn> \\l <turn assistant>\n"), (1, 1, "assistant", "\\### Assistant: </turn> ok"), (1, 1, "assistant", None),
            (2, None, "system", ""), (2, 1, "assistant", "é"), (None, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(turns)).collect()}
    text = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in [rows[0], rows[2], rows[1]])
    assert found[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(rows[1][3].encode()).hexdigest() and found[1].loss_chars == len(rows[1][3])
    assert {k: r.in_order for k, r in found.items()} == {1: False, 2: False, None: False}
    segments = chat_format.format_conversations(turns).where("conv_id = 1").orderBy("position").collect()
    assert sum(s.text.count("</turn>") for s in segments) == 3


def test_benchmark_items_are_found_in_context(spark):
    items = [prose(n) for n in (16, 30, 55)]
    words = items[1].split()
    texts = [f"{prose(90)} {items[0].upper()} {prose(40)}", items[2], " ".join(words[:9] + ["or"] + words[9:20] + ["so"] + words[21:]),
             prose(300), " ".join(words[:9]) + " " + prose(200), None, ""] + [prose(120) for _ in range(40)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, " ")], "item_id long, text string")
    found = decontamination.find_contamination(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 2), (2, 1)}
    assert decontamination.find_contamination(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_latent_space_is_fitted_on_every_document(spark):
    """Two of many documents swap words, so that all counts stay and only these passages differ."""
    words = prose(80).split()
    items = [(i, " ".join(words[i * 10:i * 10 + 10])) for i in range(8)]
    ids = [r.id for r in spark.range(2_500).orderBy(F.xxhash64("id")).collect()]
    spaces = []
    for pair in ((words[:2], words[10:12]), (words[:1] + words[10:11], words[1:2] + words[11:12])):
        texts = {i: words[20 + i % 60] for i in ids} | {i: " ".join(own) for i, own in zip(ids[-2:], pair)}
        frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
        index = decontamination.build_index(frame, items)
        spaces.append(index.space @ index.space.T)
    assert np.abs(spaces[0] - spaces[1]).max() > 1e-9


def test_short_items_of_common_words_are_found_verbatim(spark):
    words = prose(12).split()
    item, tiny = " ".join(words[:6]), " ".join(words[6:9])
    texts = [" ".join(words[::-1]) + " " + prose(60) for _ in range(40)] + [f"{prose(70)} {item} {prose(70)}", f"{tiny.upper()} {prose(9)}"]
    benchmark = spark.createDataFrame([(0, item), (1, tiny), (2, prose(20))], "item_id long, text string")
    found = decontamination.find_contamination(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.shared) for r in found} >= {(40, 0, 1.0), (41, 1, 1.0)}


def test_items_are_found_in_upper_case_with_accents(spark):
    item = prose(20, "éèêàçôûî")
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    found = decontamination.find_contamination(docs(spark, [item.upper(), prose(30)]), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 0)]


def test_pieces_of_words_are_encoded_once():
    """Addresses, numbers and words joined by signs, made up for the test, have the ids of their few pieces."""
    encoder, plain = subwords.SubwordEncoder(subwords.vocabulary_path()), Tokenizer.from_file(subwords.vocabulary_path())
    names = prose(40).split()
    texts = [f"{a}.{i}@{b}-{i * 37}.example, it's--'{b}'s {a}été. {b}…, é'{a}" for a in names for i, b in enumerate(names)]
    calls, whole = [], encoder._whole
    encoder._whole = lambda text: calls.append(text) or whole(text)
    ids, ends = encoder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(calls) < 200 < len(texts)


def test_special_tokens_depend_on_case():
    path = subwords.vocabulary_path()
    texts = ["say <|ENDOFTEXT|> now", "say <|endoftext|> Now", "Plain WORDS here"]
    ids, ends = subwords.SubwordEncoder(path).encode(texts)
    plain = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_long_text_without_repeats_has_none(spark):
    frame = docs(spark, [" ".join(map(str, range(1_500_000)))])
    assert quality_rules.text_figures(frame).where("doc_id = 0").first().n_repeat_words == 0


def test_each_language_keeps_its_good_documents(spark):
    # Documents made up for the test: figures of each rule are drawn at random, equal for good and bad ones of one language.
    trials, lost = 12, 0
    for seed in range(trials):
        rng = np.random.default_rng(seed)
        n = 4_000
        rows = [(i, "a" if i % 2 else "b", *(float(x) for x in rng.beta(1, 60, 4) + (0.4 if i % 2 and i % 10 == 1 else 0))) for i in range(n)]
        figures = spark.createDataFrame(rows, "doc_id long, lang string, " + ", ".join(f"{s} double" for s in quality_rules.SHARES))
        figures = figures.withColumn("greatest_share", F.greatest(*quality_rules.SHARES))
        labels = spark.createDataFrame([(i, int(i % 10 != 1)) for i in range(n)], "doc_id long, quality int")
        for r in quality_rules.certified_cutoffs(figures, labels).collect():
            true = 1 - (1 - (1 - r.cutoff) ** 60) ** (4 if r.rule == "greatest_share" else 1)
            lost += true > quality_rules.LOSS
    assert lost <= 1


def test_no_documents_hold_no_benchmark(spark):
    benchmark = spark.createDataFrame([(1, BASE)], "item_id long, text string")
    assert decontamination.find_contamination(docs(spark, []), benchmark).count() == 0
    assert decontamination.drop_contaminated(docs(spark, []), benchmark).count() == 0
