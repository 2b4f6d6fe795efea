"""Small tables of edge cases: nulls, ties, hot keys, boundary values and malformed records.

All names, addresses and texts in this module are synthetic test data.
"""

import json
import random
from datetime import datetime

from tests.tables import make_word_list_rows

NOON = datetime(2024, 3, 1, 12)
LONG_WORD = "pneumonoultramicroscopicsilicovolcano"


def make_edge_case_tables():
    rng = random.Random(7)

    def generate_rows(count, key_column, make_key=lambda n: 2**33 * n - 7, **choices):
        """Sample each column from its list of values. Repeat a value to increase its weight."""
        return [
            {
                key_column: make_key(n),
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            for n in range(count)
        ]

    tables = {}
    tables["purchases"] = generate_rows(
        300,
        "row_id",
        user_id=[1] * 40 + list(range(2, 80)),
        product_id=["hot"] * 20 + [' a,"b"\\ ', "é", "", *map(str, range(40))],
        gender=["F", "M", "f", " M", None],
        age=["0-17", "26-35", "55+", "unknown", "", None],
        occupation=[0, 1, 2, 20, None],
        city_category=["A"] * 20 + ["B"] * 20 + ["C", "a", None],
        stay_in_current_city_years=["0", "3", "4", "4+", "5", " 1", None],
        marital_status=[0, 1, None],
        product_category_1=[1, 5, 18, 19, None],
        product_category_2=[2, 9, 17, None],
        product_category_3=[None],
        purchase=[0, 10, 10, 500, 7000, 19999, -5, 2_000_000_000, None, None, None],
    )
    tables["outlet_sales"] = generate_rows(
        200,
        "row_id",
        item_identifier=["FDA"] * 20
        + ["NC1", "DRX", "F", "fd", *[f"FD{n}" for n in range(40)]],
        item_weight=[4.5, 9.25, 20.0, None, None, None],
        item_fat_content=["LF", " low fat ", "reg", "Regular", "lf", "\tLF", "", None],
        item_visibility=[0.0, 0.0, 0.01, 0.3, None],
        item_type=["Breads", " Seafood", "Dairy ", "breads", "Ｚ", "😀", None],
        item_mrp=[-1.0, 70.0, 70.01, 136.0, 207.0, 207.5, None],
        outlet_identifier=["hot"] * 10 + list("abcdefghijklmnopqrst"),
        outlet_establishment_year=[1999, None],
        outlet_size=["Small", "Medium", "High", "", None, None, None],
        outlet_location_type=["Tier 1", "Tier 2", "Tier 3", None],
        outlet_type=[
            "Grocery Store",
            *[f"Supermarket Type{n}" for n in (1, 2, 3)],
            None,
        ],
        item_outlet_sales=[0.0, 8.0, 16.0, 16.0, 24.0, 48.0, 4096.0, None, None, None],
    )
    tables["loan_applications"] = generate_rows(
        300,
        "loan_id",
        lambda n: f"L{n}",
        gender=["Male", "Female", None],
        married=["Yes", "No", "yes", None],
        dependents=["0", "0", "3", "3+", "3+", None],
        education=["Graduate", "Not Graduate", None],
        self_employed=[None],
        applicant_income=[0, 3000, 3000, 3000, 40_000, 2_000_000_000, -10, None],
        coapplicant_income=[0.0, 0.0, 0.0, 20_000.5, None],
        loan_amount=[0.0, 100.0, 100.0, 250.5, None, None],
        loan_amount_term=[360.0, 360.0, 360.0, 12.0, 0.0, -1.0, None],
        credit_history=[1, 1, 0, None],
        property_area=["Urban"] * 5 + ["Semiurban", "Rural", "", None],
        loan_status=["Y", "Y", "N", "y", None, None],
    )
    missing_values = ["?", " ? ", "NA", "", "  ", None]
    tables["census_records"] = generate_rows(
        400,
        "row_id",
        split=["train", "train", "test"],
        age=[-1, 0, 30, 31, 60, 61, 90, 91] * 8 + [None],
        wage_per_hour=[0] * 9 + [-3, 900, None],
        capital_gains=[0] * 5 + [99_999],
        capital_losses=[0, 0, -20, 3, 170, 2900],
        dividend_from_stocks=[0] * 60 + [5, None],
        weeks_worked=[0, 0, 13, 40, 52],
        survey_year=[2011],
        class_of_worker=["Private", " Private", "private", "na"] * 60 + missing_values,
        education=["School"] * 100 + ["Unavailable"] * 4 + ["?"] * 3 + list("abcdef"),
        marital_status=["Married", "Other", "Single "],
        industry=[None],
        sex=["Female"] * 80 + ["?"],
        birth_country=list("abcdefghijklmnopqrst"),
        previous_region=["North", "South"] + missing_values,
        income_level=["-50000"] * 6 + [" -50000 ", "+50000", "50000+.", "?"],
    )
    for record in tables["census_records"]:
        record["employer_size"] = record["weeks_worked"] // 10 + rng.randint(0, 1)

    titles = ["Mr.", "Mr.", "Mrs.", "Dr.", "Dona.", "the", "Rev.", "Ms.", "dr.", ""]
    tables["passengers"] = generate_rows(
        250,
        "passenger_id",
        survived=[0, 0, 1, 1, 2, None],
        pclass=[1, 3, None],
        name=[f"Doe, {title} Sam" for title in titles]
        + [
            'O"Ö, Miss. "Q" \\',
            "No comma",
            "A,Tight",
            "B, Sir., Jr",
            " x\r\ny\nz\r ",
            "NA",
            None,
        ],
        sex=["male", "female", "Male", " ", None],
        age=[0.9, 29.5, -1.5, 1e12, None],
        sibsp=[0, 1, None],
        parch=[0, 0, 2],
        ticket=["hot"] * 5
        + ["007", "9" * 18, "9" * 19, "12 ", "12\n", "٣", "😀1", "?", "", None],
        fare=[0.0, 7.25, 1e-7, 512.3292, None, None],
        cabin=["", " ", "  ", "C1", " c2  c2 ", "A\tB", None],
        embarked=["S", "C", "", " ", None],
    )

    outputs = generate_rows(
        400,
        "example_id",
        run_id=[1, 1, 1, 2**40],
        epoch=[0, 1, 2],
        phase=["train", "validation", "validation"],
        label=[0, 0, 0, 1, 1, 2, 3, -1, None],
        score=[0.0, 0.1, 0.3, 0.5, 0.5, 0.7, 1.0, None, None, None],
        logits=[[1.0, 1.0], [-2.5, 900.0, 900.0], [0.1, 0.2, -0.3], None],
        logged_at=[NOON],
    )
    single_class_row = {
        "run_id": 3,
        "phase": "validation",
        "example_id": 1,
        "label": 1,
        "score": 0.25,
    }
    tied_epochs = [
        {**single_class_row, "epoch": epoch, "logged_at": NOON} for epoch in (0, 1)
    ]
    tables["epoch_outputs"] = outputs + outputs[:30] + [outputs[0]] * 200 + tied_epochs

    vectors = [[rng.gauss(1000, n + 1) for n in range(64)] for _ in range(30)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [None] + [1.0] * 63,
        [float("nan")] * 64,
        [float("inf")] * 64,
    ]
    embeddings = [*vectors, vectors[0], *invalid_vectors]
    tables["embeddings"] = [
        {"vec_id": n, "embedding": v} for n, v in enumerate(embeddings)
    ]
    return {**tables, **_make_text_tables(rng), **_make_image_tables(rng)}


def _make_text_tables(rng):
    words = "good bad films film cats geese was the a x 7 42 abc cat act café ΟΔΟΣ 漢字 ½".split()
    words += [LONG_WORD, "Good", "bad!", "<br />", "&amp;", "un<i>believ</i>able"]

    def generate_sentence(length):
        return " ".join(rng.choices(words, k=length))

    texts = [generate_sentence(rng.randint(1, 30)) for _ in range(40)] + [
        generate_sentence(900)
    ]
    texts += [
        None,
        "",
        "<p></p>",
        "a < b",
        "&lt;b&gt;x&amp;lt;y&#39;s&nbsp;z&copy;",
        "<a\nb>good",
    ]
    texts += [
        "İstanbul 🎬\tgood bad\vcat\r\nact \t",
        "c" * 100,
        "c" * 101,
        *[texts[0]] * 20,
    ]
    reviews = [
        {
            "review_id": 2**33 * n - 7,
            "review": text,
            "sentiment": rng.choice([0, 1, 1, 2, None]),
        }
        for n, text in enumerate(texts)
    ]
    rng.shuffle(reviews)

    typos = [
        "ca",
        "c",
        "godo",
        "flim",
        "bda",
        "zzzzzz",
        LONG_WORD[1:] + "s",
        LONG_WORD[:-2],
    ]
    messages = [generate_sentence(rng.randint(1, 5)) for _ in range(25)] + [
        "good film"
    ] * 15
    messages += [
        " ".join(typos),
        "",
        "the",
        "#Good @made_up-1x<USR>y http://x.example/a?b #",
        "🎬",
    ]
    payloads = [
        json.dumps({"user": {"name": "someone"}, "text": text}) for text in messages
    ]
    payloads += [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        '[{"text": "a"}]',
        '{"text": "cut off"',
    ]
    payloads += [
        '{"text": "a"} x',
        '{"text": "a"}{"text": "b"}',
        "{'text': 'a'}",
        '{"text": 5}',
    ]
    payloads += [
        '{"text": null}',
        '{"text": ["a"]}',
        '{"user": {"text": "a"}}',
        ' {"text": "a"} ',
    ]
    posts = [
        {"post_id": 2**33 * n - 7, "created_at": NOON, "payload": payload}
        for n, payload in enumerate(payloads)
    ]

    vocabulary = {
        "src": ["good", "bad", "film", "cat", "the", "café", "<usr>"],
        "dst": ["bon", "mal", "cat"],
    }
    vectors = [
        {"word": word, "lang": lang, "vector": [rng.gauss(0, 0.1) for _ in range(50)]}
        for lang in vocabulary
        for word in vocabulary[lang]
    ]
    vectors += [
        {"word": word, "lang": lang, "vector": [0.0] * 50}
        for word in "xy"
        for lang in vocabulary
    ]
    pairs = [
        "good bon",
        " bad mal ",
        "cat cat",
        "x x",
        "good bon",
        "",
        "bad  mal",
        "Good bon",
        "a b c",
    ]
    return {
        "reviews": reviews,
        "documents": [
            {"doc_id": n, "text": text} for n, text in enumerate(texts + texts[-30:])
        ],
        "posts": posts + posts[::3] + [posts[0]] * 40,
        "word_vectors": vectors,
        "word_lists": make_word_list_rows(
            stop_words=["the", "a", "be", "the", "cats", " x"],
            lemmas=[
                "films film",
                " geese goose ",
                "geese gander",
                "was be",
                "cats cat",
                "cat 7",
            ]
            + ["", "good", "bad  worse", "abc d e"],
            searches=["good film", "unknown", "", "#BAD @someone", "good film"],
            pairs_train=pairs,
            pairs_test=[*pairs, "film y"],
            subwords=[
                "go",
                "[PAD]",
                "[UNK]",
                "[CLS]",
                "[SEP]",
                "good",
                "##od",
                "film",
                "##s",
                "c",
            ]
            + ["##c", "cafe", "!", "<", "οδος", "good", "b", "##a", "istanbul"],
        ),
    }


def _make_image_tables(rng):
    images, annotations = [], []

    def add_image(path, shape, labels=(), boxes=(), **overrides):
        height, width, channels = shape
        pixels = rng.choices([0, 17, 128, 254, 255], k=height * width * channels)
        dimensions = {"height": height, "width": width, "channels": channels}
        images.append(
            {
                "path": path,
                "modified_at": NOON,
                **dimensions,
                "pixels": pixels,
                **overrides,
            }
        )
        annotations.extend({"path": path, "label": label} for label in labels)
        annotations.extend(
            {"path": path, "box": dict(zip("xywh", box))} for box in boxes
        )

    shapes_by_folder = {
        "digits/train": (16, 16, 1),
        "digits/test": (16, 16, 1),
        "signs/train": (16, 16, 3),
        "signs/test": (16, 16, 3),
        "objects/train/cat": (16, 16, 3),
        "objects/train/É+ 1": (16, 16, 3),
        "objects/test/cat": (16, 16, 3),
        "objects/test/only in test": (16, 16, 3),
        "objects/train/too/deep": (16, 16, 3),
        "faces/ada": (24, 24, 1),
        "camera/door": (24, 48, 3),
    }
    for folder, shape in shapes_by_folder.items():
        size, default_boxes = shape[0] * shape[1] * shape[2], [(1, 2, 19, 20)]
        for n, labels in enumerate(
            [[1], [2, 2, None], [3], [0], [1, 2], [None], [], [12], [-1]]
        ):
            add_image(f"{folder}/{n}.png", shape, labels, default_boxes)
        add_image(f"{folder}/small.png", (5, 7, 1), [1], default_boxes)
        add_image(f"{folder}/tiny.png", (1, 4, 3), [1], default_boxes)
        invalid_overrides = [
            {"pixels": [0] * (size - 1) + suffix}
            for suffix in ([], [None], [256], [-1])
        ]
        invalid_overrides += [
            {"pixels": None},
            {"height": None},
            {"channels": 2},
            {"height": 2**31 - 1},
        ]
        invalid_overrides.append({"height": -shape[0], "width": -shape[1]})
        for n, override in enumerate(invalid_overrides):
            add_image(f"{folder}/broken{n}.png", shape, [1], default_boxes, **override)

    duplicate_pixels = rng.choices(range(256), k=30 * 30)
    for path in ["faces/bo/twin.png", "faces/al/twin.png", "camera/hall/twin.png"]:
        add_image(
            path,
            (30, 30, 1),
            boxes=[(0, 0, 30, 30)] * 2 + [(1, None, 3, 3)],
            pixels=duplicate_pixels,
        )
    add_image(
        "faces/cy/two_boxes.png", (24, 24, 3), boxes=[(0, 0, 20, 20), (90, 0, 5, 5)]
    )
    edge_case_boxes = [
        (-3, -3, 14, 13),
        (30, 10, 2**31 - 1, 99),
        (48, 0, 9, 9),
        (5, 5, 0, 9),
        (9, 9, -4, 4),
    ]
    add_image(
        "camera/hall/edges.png",
        (24, 48, 3),
        boxes=[*edge_case_boxes, (0, 0, 9, 20), (2, 0, 10, 10)],
    )
    annotations.append({"path": "digits/train/no_image.png", "label": 4})
    return {"image_files": images, "image_annotations": annotations}
