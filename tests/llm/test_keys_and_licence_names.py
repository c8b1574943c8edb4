"""Private keys wherever they stand, and licence names in common text. All keys are made up for the test."""

from __future__ import annotations

import base64
import textwrap

import pytest

from sluice.llm.licenses import scan_licences
from sluice.llm.secrets import find_secrets


def element(tag: int, data: bytes) -> bytes:
    size = bytes([len(data)]) if len(data) < 128 else b"\x82" + len(data).to_bytes(2)
    return bytes([tag]) + size + data


def made_up_key(size: int) -> str:
    key = element(0x30, element(0x02, b"\0") + element(0x04, bytes(i * 7 % 256 for i in range(size))))
    return base64.b64encode(key).decode()


def keys(text: str) -> list[str]:
    return [text[start:end] for start, end, kind in find_secrets(text) if kind == "key"]


def test_keys_on_neighbouring_lines():
    first, second = made_up_key(53), made_up_key(70)
    assert not first.endswith("=")
    assert keys(f"{first}\n{second}\n") == [first, second]


def test_key_after_lines_that_look_like_one():
    like = "MIIB" + "abcd" * 15
    key = "\n".join(textwrap.wrap(made_up_key(300), 64))
    assert keys(f"{like}\n{like}\n{key}\n{like}") == [key]


def test_encrypted_key_counts_and_a_digest_does_not():
    def encoded(identifier: str) -> str:
        cipher = element(0x30, bytes.fromhex(identifier) + element(0x30, b""))
        return base64.b64encode(element(0x30, cipher + element(0x04, bytes(range(64))))).decode()

    encrypted, digest = encoded("06092a864886f70d01050d"), encoded("0609608648016503040203")
    assert keys(encrypted) == [encrypted]
    assert keys(digest) == []


@pytest.fixture(scope="module")
def licences(spark):
    texts = {
        "The book was published under MIT Press supervision.": [],
        "The work is provided under MIT grants.": [],
        "The code is licensed under MIT.": ["MIT"],
        "License: MIT": ["MIT"],
        "## License\n\nMIT\n": ["MIT"],
        "MIT License\n\nCopyright (c) the authors": ["MIT"],
        "License: Apache 2.0": ["Apache-2.0"],
        "   Apache License\n   Version 2.0, January 2004": ["Apache-2.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["LGPL-3.0-only"],
        "She studied at MIT. A license is needed to drive.": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row.doc_id: row.licences for row in scan_licences(docs).collect()}
    return {text: (found[k], expected) for k, (text, expected) in enumerate(texts.items())}


def test_licence_names_in_common_text(licences):
    assert {text: found for text, (found, _) in licences.items()} == {text: want for text, (_, want) in licences.items()}
