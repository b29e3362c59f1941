"""Cards and phones beside other numbers, and the same number written in several ways. All values are made up for the tests."""

from __future__ import annotations

import re

import pytest

from tierflow.llm.pseudonyms import pseudonymise

CARD = "4111111111111111"


def replaced(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonymise(frame, "key").orderBy("doc_id").collect()]


def test_cards_beside_short_numbers(spark):
    forms = [
        "{}", "4111 1111 1111 1111 123", "{} 12/26", "2 {}", "2024 4111 1111 1111 1111 12", "no 7, 4111-1111-1111-1111.", "{} {}", "x 12 {} 345 y",
    ]
    texts = [f.replace("{}", CARD) for f in forms]
    made = replaced(spark, texts)
    hidden = re.sub("[^0-9]", "", made[0])
    assert hidden != CARD
    spread = " ".join(hidden[i : i + 4] for i in range(0, 16, 4))
    want = [t.replace(CARD, hidden).replace("4111 1111 1111 1111", spread).replace("4111-1111-1111-1111", spread.replace(" ", "-")) for t in texts]
    assert made == want
    assert replaced(spark, ["3782 822463 10005 9"])[0].endswith(" 9") and "822463" not in replaced(spark, ["3782 822463 10005 9"])[0]


@pytest.mark.parametrize(
    "same",
    [
        ["+1 (555) 123-4567", "+15551234567", "+1 555 123 4567", "+1-555-123-4567 12 items", "+1.555.123.4567 (2)"],
        ["+44 20 7946 0958", "+442079460958", "+44 20 7946 0958 12 items", "+44 2079 460958, 5"],
        ["+49 30 12345678", "+493012345678", "+49 30 12345678 12"],
        ["+351 912 345 678", "+351912345678 1 x"],
        ["+380 44 123 4567", "+380441234567"],
    ],
)
def test_one_phone_has_one_pseudonym(spark, same):
    made = replaced(spark, same)
    size = len(re.sub("[^0-9]", "", same[0]))
    digits = [re.sub("[^0-9]", "", text)[:size] for text in made]
    assert len(set(digits)) == 1 and digits[0] != re.sub("[^0-9]", "", same[0])
    for given, text in zip(same, made, strict=True):
        assert len(text) == len(given) and re.sub("[0-9]", "", text) == re.sub("[0-9]", "", given)
        assert re.sub("[^0-9]", "", text)[size:] == re.sub("[^0-9]", "", given)[size:]


def test_other_numbers_stay(spark):
    texts = ["4111111111111112", "1234 5678 9012 3456 7890", "+12", "12345678901234567890123", "v1.4111111111111111", "2024 2025 2026 2027"]
    assert replaced(spark, texts) == texts
