"""Encoding, personal data, toxicity, page text and mixing over small made-up inputs."""

import hashlib
import json
import os
import random
import re
import time
import zlib

import numpy as np
from pyspark.sql import functions as F
from dimforge.llm import bpe, html_text, mixing, personal_data, token_store, toxicity
from dimforge.llm.word_pieces import json_tokenizer, rank_encoding
from tests.llm.corpus import frame, key, rows

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_bpe_equals_the_library_and_decodes(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    encoding = rank_encoding(open(path, "rb").read())
    want = []
    for r in rows():
        ids = encoding.encode_ordinary(r[1] or "")
        want.append((r[0], len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((r[1] or "").encode()).hexdigest()))
    assert sorted(map(tuple, bpe.encode_documents(frame(spark), path).collect()), key=key) == sorted(want, key=key)
    assert bpe.encode_documents(frame(spark, []), path).count() == 0


def test_token_store_round_trip(spark, scratch):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = json_tokenizer(open(path, "rb").read())
    token_store.write_tokens(frame(spark), path, os.path.join(scratch, "store"))
    ids = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows()]
    found = token_store.stored_documents(spark, os.path.join(scratch, "store")).orderBy("start").collect()
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=key) == \
        sorted(((i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids), key=key)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    assert [r.doc_id for r in found if r.doc_id is not None] == sorted(i for i, _ in ids if i is not None)
    assert token_store.read_document(spark, os.path.join(scratch, "store"), 12) == dict(ids)[12]
    assert token_store.read_document(spark, os.path.join(scratch, "store"), 10_000) is None


def test_token_store_keeps_vocabularies_apart_and_knows_special_names(spark, scratch):
    # Made-up texts with the name of a special token in odd places.
    texts = ["a<|endoftext|>b  <|endoftext|> c", "<|endoftext|>", "plain words  here\n\n and \n there ", " ", "  ", "\n x", "end \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for name in ("byte_bpe_50k.json", "small.json"):
        path = os.path.join(TOKENIZERS, name)
        if name == "small.json":
            # The same vocabulary without its last merges gives other ids.
            model = json.load(open(os.path.join(TOKENIZERS, "byte_bpe_50k.json")))
            model["model"]["merges"] = model["model"]["merges"][:500]
            path = os.path.join(scratch, name)
            json.dump(model, open(path, "w"))
        tokenizer = json_tokenizer(open(path, "rb").read())
        token_store.write_tokens(docs, path, os.path.join(scratch, name + "-store"))
        for i, text in enumerate(texts):
            assert token_store.read_document(spark, os.path.join(scratch, name + "-store"), i) == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = ["a.b@c.de, x@y.z.w_q@r.st 1.2.3.4 and 1.2.3.256 1.2.3.4.5.6.7.8", "pay 4539 1488 0343 6467 or 4539 1488 0343 6468", "call +1 (555) 010-9999. or +12", None, "",
             "é漢🎉 m@n.op", "1 2 3 " * 3000]
    texts += [f"{w} {v} zorblax m@n.op {v} {w}" for w, v in zip("abide cradle dimple ember fathom".split(), "green river stone cloud field".split())]
    texts += [f"filler words {'lorem ipsum ' * 40} {i}" for i in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    base = lambda i: [s.value for s in found[i].spans if s.kind in personal_data.PATTERNS]
    assert base(0) == ["a.b@c.de", "x@y.z.w", "_q@r.st", "1.2.3.4", "1.2.3.4", "5.6.7.8"]
    assert base(1) == [] or all(len(re.sub("[^0-9]", "", v)) <= 19 for v in base(1))
    assert base(2) == ["+1 (555) 010-9999"] and base(3) == base(4) == [] and base(6) == []
    assert [(s.start, s.end) for s in found[5].spans] == [(4, 10)] and found[5].sanitised == "é漢🎉 [email]"
    assert "zorblax" not in found[7].sanitised and "green" in found[7].sanitised


def test_base_spans_equal_plain_patterns(spark):
    # Made-up strings of digits, marks and addresses.
    rng = random.Random(9)
    bits = ["a.b@c.de", "x@y", "1.2.3.4", "999.1.1.1", "4539 1488 0343 6467", "4539-1488-0343-6467", "+1 555 010 9999", "+", "7", "77", ".", "@", " ", "-", "é", "漢", "(", ")", "q"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False, "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in plain] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {i: [(kind, m.start(), m.end()) for kind, p in plain.items() for m in re.finditer(p, t) if good(kind, m[0])] for i, t in enumerate(texts)}


def test_many_addresses_in_one_text(spark):
    text = " ".join(f"u{i}@example.org" for i in range(20_000))
    started = time.time()
    spans = spark.createDataFrame([(1, text)], "doc_id long, text string").select(F.size(personal_data.find_spans(F.col("text"), "email", F.lit(personal_data.PATTERNS["email"])))).first()[0]
    assert spans == 20_000 and time.time() - started < 30


def test_ordinary_rare_words_beside_values_stay(spark):
    # Made-up address; "wend" and "sallow" occur once, but nothing says that they are names.
    texts = ["they wend past k@example.org and sallow fields"] + [f"they went past and over the fields {'lorem ipsum ' * 100}"] * 30
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.where("doc_id = 0").first().sanitised == "they wend past [email] and sallow fields"
    assert personal_data.find_personal_data(found.limit(0)).count() == 0


def test_words_disclose_rare_values_in_every_document(spark):
    # Made-up people and addresses.
    texts = ["please write to Quentin Vossberg at qv@example.org about the lorem", "the lorem was told that Vossberg moved", "ask zorblax k@example.org now",
             *(f"{w} zorblax k@example.org {w}" for w in ("river", "stone", "cloud", "field")), "only zorblax here"]
    texts += [f"please write to the lorem at now about ask {'lorem ipsum ' * 400}" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert found[0].sanitised == "please write to [general] [general] at [email] about the lorem"
    assert found[1].sanitised.startswith("the lorem ") and "Vossberg" not in found[1].sanitised
    assert found[7].sanitised == "only  here" and found[8].sanitised == texts[8]


def test_misspelled_terms_match():
    lexicon = toxicity.Lexicon([("dunce", False), ("oaf", False), ("grub", True)])
    kinds = {w: [k for *_, k in lexicon.hits(w)] for w in ("dunce", "dunc", "duncce", "dxnce", "dxxce", "oaf", "oef", "grubby", "grab", "")}
    assert kinds == {"dunce": [2], "dunc": [1], "duncce": [1], "dxnce": [1], "dxxce": [], "oaf": [2], "oef": [], "grubby": [2], "grab": [], "": []}


def test_errors_are_edits_of_one_letter():
    rng = random.Random(6)
    terms = ["".join(rng.choice("abc") for _ in range(rng.randint(5, 7))) for _ in range(12)]
    lexicon = toxicity.Lexicon([(t, False) for t in terms])

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
        return row[-1]

    for word in ("".join(rng.choice("abcd") for _ in range(rng.randint(3, 9))) for _ in range(1500)):
        nearest = min(distance(word, t) for t in terms)
        assert [kind for *_, kind in lexicon.hits(word)] == ([2 - nearest] if nearest < 2 else [])


def test_quoting_a_term_is_not_throwing_it():
    lexicon = toxicity.Lexicon([("dunce", False)])
    # Features: constant, any exact, exact, misspelled, quoted, thrown.
    quoted, thrown = toxicity.features(lexicon, 'He said: "dunce" is an old word.'), toxicity.features(lexicon, "Listen, you, dunce!")
    assert quoted[4] > 0 == quoted[5] and thrown[5] > 0 == thrown[4]


def test_terms_of_all_scripts_match():
    lexicon = toxicity.Lexicon([("馬鹿者", False), ("쓰레기", True), ("𐐨𐐩𐐪", False)])
    assert lexicon.hits("a 馬鹿者, 쓰레기통 𐐨𐐩𐐪 漢字") == [(2, 5, 2), (7, 11, 2), (12, 15, 2)]


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults stand for real ones.
    docs = [(i, f"word{i % 7} some text about things {'you are a dunce' if i % 4 == 0 else 'and more'} here", "en") for i in range(400)] + [(None, None, None), (400, "", None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    table = spark.createDataFrame(docs, "doc_id long, text string, toxicity string")
    scored = toxicity.score_toxicity(table, labels).withColumn("held", toxicity.held_out(F.col("doc_id"))).collect()
    assert len(scored) == 402 and all((r.toxicity >= 0.5) == (r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 0) for r in scored)
    assert toxicity.score_toxicity(table, labels.where("toxic = 0")).where("toxicity >= 0.5").count() == 0


def test_page_text(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy now</div><article><h1>Head &amp; tail</h1>"
            "<p>First  <b>bold</b>\n text<script>var t='</p>'</script>.</p><p>Short.</p><div class=comments><p>I disagree with all of this, sir, and so does my dog.</p></div>"
            "</article><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", None), (4, "<article><p>cut off &am", None)], "page_id int, html string, text string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {1: "Head & tail\nFirst bold text .\nShort.", 2: "", 3: "", 4: "cut off &am"}


def test_names_of_side_pieces_do_not_drop_the_article():
    # Made-up news.
    tree = html_text.train_tree()
    long = "The council met on Tuesday to talk about the new road, and after four hours of debate it voted for the longer route."
    menu = "<div><a href=/>Home</a></div><div><a href=/n>News</a></div>"
    want = f"Road\n{long}"
    assert html_text.main_text(f"<div class='layout with-sidebar'>{menu}<article><h1>Road</h1><p>{long}</p></article></div>", tree) == want
    assert html_text.main_text(f"{menu}<article class='post tag-social'><h1>Road</h1><p>{long}</p></article>", tree) == want
    assert html_text.main_text(f"{menu}<article><div class='article-header'><h1>Road</h1></div><p>{long}</p></article>", tree) == want
    assert html_text.main_text(f"<div class='layout with-sidebar'>{menu}<p>{long}</p><p>{long}</p></div>", tree) == f"{long}\n{long}"
    assert html_text.main_text(f"{menu}<article><h1>Road</h1><p>{long}</p></article><div id=comments><article class=comment><p>{long}</p></article></div>", tree) == want


def test_comments_go_whatever_their_length():
    # Made-up pages whose comments are many times as long as the article.
    tree = html_text.train_tree()
    first, second = "The bridge was shut at noon after two of its old beams had cracked in the frost.", "Crews will work on it through the night, the town said on Monday morning."
    said = "".join(f"<li class='comment'><p>{first} I saw it myself, number {i}.</p><p>Sad.</p></li>" for i in range(40))
    want = f"Bridge\n{first}\nNobody fell.\n{second}"
    text = f"<h1>Bridge</h1><p>{first}</p><p>Nobody fell.</p><p>{second}</p>"
    for page in (f"<body><article>{text}<section class='comments'><ul>{said}</ul></section></article>", f"<body><article>{text}</article><div id='comments'><ul>{said}</ul></div>",
                 f"<body class='has-comments'><div class='comments-open'>{text}<div class='comment-list'>{said}</div></div>"):
        assert html_text.main_text(page, tree) == want


def test_short_blocks_between_paragraphs_stay_without_article_element():
    # Made-up news.
    long = "Shopkeepers along the high street fear for their trade, while parents hope that the way to school will be much safer soon."
    page = f"<div>Friday 3 May</div><div>Light rain</div><div><a href=/>Home</a></div><div><h1>A new road</h1><p>{long}</p><h2>Trade</h2><p>{long}</p><p>They wait.</p><p>{long}</p>" \
        f"<ul><li>north</li><li>south side</li><li>east</li></ul><p>{long}</p></div><div>Copyright 2020</div><div>Printed in Kent</div><div>Top</div>"
    assert html_text.main_text(page, html_text.train_tree()).split("\n") == \
        ["A new road", long, "Trade", long, "They wait.", long, "north", "south side", "east", long]


def test_mix_comes_near_its_targets(spark):
    mixed = mixing.mix_sources(frame(spark), block_words=10).collect()
    assert len(mixed) == len(rows()) and all(0 <= r.taken <= 3 * r["size"] for r in mixed)
    total = sum(r["size"] for r in mixed)
    by_source = {r.source: (r.target, r.source_size) for r in mixed}
    assert abs(sum(t for t, _ in by_source.values()) - total) < 1e-6 * total
    for source, (target, size) in by_source.items():
        assert target <= 3 * size + 1e-6 and abs(sum(r.taken for r in mixed if r.source == source) - target) <= 20
    assert mixing.mix_sources(frame(spark, [])).count() == 0


def test_mix_of_many_sources_keeps_its_targets(spark):
    lengths = np.random.default_rng(6).lognormal(4, 0.8, 12_000).astype(int) + 1
    docs = spark.createDataFrame([(i, "w " * int(n), f"s{i % 400:03}") for i, n in enumerate(lengths)], "doc_id long, text string, source string")
    wanted = {r.source: r.target for r in mixing.mix_sources(docs, block_words=10).select("source", "target").distinct().collect()}
    kept = {r.source: r.n for r in mixing.mixed_documents(docs, block_words=10).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    for k in range(3):
        ours = sorted(wanted)[k::3]
        assert abs(sum(kept.get(s, 0) for s in ours) / sum(wanted[s] for s in ours) - 1) < 0.03
