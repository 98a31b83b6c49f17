"""Tests for replacing PII with surrogates. All names, numbers, addresses and secrets are synthetic."""

import ipaddress
import re

import pytest

from tests.llm.corpus import make_documents_df, random_text
from tests.support import rows_of
from tillhouse.llm.entities import SCRIPT_PROFILES, luhn_sum
from tillhouse.llm.queries import read_table, surrogate_texts
from tillhouse.llm.surrogates import assign_surrogates, replace_personal_data
from tillhouse.sources.scratch import Scratch

KEY = b"made up for the test"
SECRET = f"token = '{'c0fe' * 10}'"
TEXTS = {
    "email": "Write to Jo.Doe7@mail.example.com, jo.doe7@mail.example.com or иван@почта.рф.",
    "phone": "Call +1 (411) 555-1507 or 411.555.1507, +44 20 7946 0958 or ٤١١-٥٥٥-١٥٠٧.",
    "card": "Paid by 4111 1111 1111 1111, that is 4111111111111111.",
    "others": f"078-05-1120 at 10.200.3.44 or 2001:db8::8a2e:7334 has DE89 3704 0044 0532 0130 00; {SECRET}",
    "names": "Maria Schmidt met Mr. Peter Schmidt. Later Maria and SCHMIDT left with Mrs. Zoltana Quill.",
    "scripts": "Анна Иванова и Иван Иванов. Ελένη Παππά. 王小明先生来了，王小明说。",
    "clean": "Maria is no name alone. Version 1.2.3.4.5 of 2020-01-05 costs 1,234.50 at 12:30:45 in New York.",
}


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.fixture(scope="module")
def replaced(spark):
    """Map each key of ``TEXTS`` to its pseudonymized text and the surrogates it contains."""
    result = rows_of(
        replace_personal_data(make_documents_df(spark, enumerate(TEXTS.values())), KEY)
    )
    return dict(
        zip(
            TEXTS,
            (
                (text, [text[start:stop] for start, stop, _ in spans])
                for _, text, spans in result
            ),
        )
    )


def test_replaces_values_and_preserves_format(replaced):
    for name in ("email", "phone", "card"):
        assert shape(replaced[name][0]) == shape(TEXTS[name])
    assert [len(surrogates) for _, surrogates in replaced.values()] == [
        3,
        4,
        2,
        5,
        8,
        8,
        0,
    ]
    assert not any(
        surrogate in TEXTS[name] for name in TEXTS for surrogate in replaced[name][1]
    )
    assert replaced["clean"][0] == TEXTS["clean"]


def test_format_variants_of_an_entity_share_a_surrogate(replaced):
    mixed_case, lowercase, cyrillic = replaced["email"][1]
    assert mixed_case.lower() == lowercase and re.fullmatch(r"[Ѐ-ӿ@]+\.рф", cyrillic)
    us_phone, dotted_phone, uk_phone, arabic_phone = (
        int(re.sub(r"\D", "", number)) for number in replaced["phone"][1]
    )
    assert (
        us_phone == dotted_phone == arabic_phone != uk_phone
        and not replaced["phone"][1][3].isascii()
    )
    assert "+1 (" in replaced["phone"][0] and "+44 " in replaced["phone"][0]


def test_surrogates_are_valid_for_their_entity_type(replaced):
    spaced_card, card = replaced["card"][1]
    assert (
        spaced_card.replace(" ", "") == card
        and card[0] == "4"
        and luhn_sum(card) % 10 == 0
    )
    ssn, ipv4, ipv6, iban, secret = replaced["others"][1]
    assert (shape(ssn), shape(ipv4)) == ("999-99-9999", "99.999.9.99")
    assert [ipaddress.ip_address(address).version for address in (ipv4, ipv6)] == [4, 6]
    assert (
        int("".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]).replace(" ", "")))
        % 97
        == 1
    )
    assert re.fullmatch("[0-9a-f]{40}", secret)


def test_names_preserve_gender_script_and_coreference(replaced):
    (
        maria,
        schmidt,
        peter,
        peter_surname,
        maria_repeat,
        upper_surname,
        unlisted_name,
        other_surname,
    ) = replaced["names"][1]
    assert (
        maria.lower() in SCRIPT_PROFILES["LATIN"].female_name
        and peter.lower() in SCRIPT_PROFILES["LATIN"].male_name
    )
    assert (maria_repeat, peter_surname, upper_surname) == (
        maria,
        schmidt,
        schmidt.upper(),
    ) and other_surname != schmidt
    assert unlisted_name.istitle() and unlisted_name.endswith("a")

    text, (anna, stem, ivan, _, eleni, _, titled_name, untitled_name) = replaced[
        "scripts"
    ]
    assert (
        anna.lower() in SCRIPT_PROFILES["CYRILLIC"].female_name
        and ivan.lower() in SCRIPT_PROFILES["CYRILLIC"].male_name
    )
    assert text.startswith(f"{anna} {stem}ова и {ivan} {stem}ов.") and re.fullmatch(
        "[А-я]+", stem
    )
    assert (
        eleni.lower() in SCRIPT_PROFILES["GREEK"].female_name
        and titled_name == untitled_name
        and titled_name.endswith("强")
    )


def test_surrogates_do_not_collide_in_dense_value_space(spark):
    entities_df = spark.range(200, 900).selectExpr(
        "'phone' AS kind", "string(id) AS value"
    )
    with Scratch(spark) as scratch:
        _, values, surrogates = map(
            set, zip(*assign_surrogates(entities_df, KEY, scratch).collect())
        )
    assert len(values) == len(surrogates) == 700 and not values & surrogates


def test_handles_edge_case_rows_with_a_different_key(spark, replaced, nothing_is_small):
    long_text = random_text(1, 200_000)
    card_text = TEXTS["card"]
    rows = [
        (1, None),
        (2, ""),
        (None, card_text),
        (3, card_text),
        (3, card_text),
        (3, "another text"),
        (4, f"{long_text} {card_text}"),
    ]
    result_df = replace_personal_data(
        make_documents_df(spark, rows, "entities", "key", "found"), b"another key"
    )
    actual = rows_of(result_df, "doc_id", "text")
    new_text = actual[0][1]
    assert new_text not in (card_text, replaced["card"][0])
    assert actual == [
        (None, new_text),
        (1, None),
        (2, ""),
        (3, new_text),
        (3, new_text),
        (3, "another text"),
        (4, f"{long_text} {new_text}"),
    ]
    assert rows_of(result_df.select("key", "found").distinct()) == [("key", "found")]
    assert replace_personal_data(make_documents_df(spark, []), KEY).collect() == []


def test_job_replaces_all_pii_and_preserves_other_text(spark, chain):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|[0-9a-f]{40}"
    )
    source_rows = rows_of(read_table(spark, chain, "documents"), "doc_id", "text")
    for (_, old_text), (_, new_text, count) in zip(
        source_rows, rows_of(surrogate_texts(spark, chain)), strict=True
    ):
        assert pii_pattern.sub("", old_text) == pii_pattern.sub(
            "", new_text
        ) and count == len(pii_pattern.findall(old_text))
        assert not set(pii_pattern.findall(old_text)) & set(
            pii_pattern.findall(new_text)
        )
