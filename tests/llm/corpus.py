"""Made-up documents for the tests: words drawn by a seed, with copies, near copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, spans int, _id long"


def rows():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeghiklmnorstuä") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    passage = draw(60)
    texts = [" ".join(draw(rng.randint(1, 220))) for _ in range(60)]
    texts += [" ".join(draw(20) + passage + draw(20)) for _ in range(6)]
    texts += texts[:8] + [texts[1].replace(" ", " \n "), texts[2].upper()]
    base = draw(300)
    for _ in range(12):
        changed = base.copy()
        for _ in range(3):
            changed[rng.randrange(300)] = rng.choice(words)
        texts.append(" ".join(changed))
    texts += [None, None, "", "   ", "one", "one", "a\x0bb\x0cc  d\r\n", "la " * 120, "la la lo " * 60, "x" * 50_000, " ".join(draw(9000)), "é ü 漢字 🎉  end "]
    ids = list(range(len(texts)))
    out = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", None, "clash", 1, 2) for i, t in zip(ids, texts)]
    return out + [out[3], out[3], (None, texts[4], None, None, None, None, None, None), (None, "alone without an id", None, None, None, None, None, None)]


def frame(spark, only=None):
    return spark.createDataFrame(rows() if only is None else only, SCHEMA)


def key(value):
    """Sorts rows with nulls."""
    return tuple((v is None, v) for v in value)
