"""Secrets that the fixed patterns see in part or not at all. All credentials here are made up for the tests."""

import pytest
from lantern.llm import secrets


def found(text):
    return [text[s.start:s.end] for s in secrets.find_secrets(text)]


def test_passwords_with_signs_are_masked_whole(spark):
    text = 'password = "hunter2hu!nter2" and more'
    assert found(text) == ['password = "hunter2hu', "hunter2hu!nter2"]
    rows = spark.createDataFrame([(text,)], "text string")
    assert rows.select(secrets.redacted()).first()[0] == '[secret]" and more'


@pytest.mark.parametrize("line, value", [
    ("DB_PASS=Xk39fj20fkd", "Xk39fj20fkd"),
    ("  private_key: Zk39fj2LQp8x  # rotated", "Zk39fj2LQp8x"),
    ("export USER_PASS=k9$fj<20fkd", "k9$fj<20fkd"),
    ("db.passphrase=correct horse battery", "correct horse battery"),
    ("pwd = 'Xk$9fj20fkdQ'", "Xk$9fj20fkdQ"),
    ('private_key = "-----BEGIN KEY-----\\nMIIx9f2kQ"', "-----BEGIN KEY-----\\nMIIx9f2kQ"),
    ('credentials = "' + "Zk39fj2LQp8x" * 500 + '"', "Zk39fj2LQp8x" * 500),
])
def test_values_of_configuration_lines_and_with_any_sign(line, value):
    assert found(f"[main]\n{line}\nport=80") == [value]


@pytest.mark.parametrize("line", ["DB_PASS=${DB_PASS_PROD}", "private_key: <private-key-1>", "db_pass = 'your-password-here'", "private_key = load_key(path2)",
                                  "private_key = config.private_key2", "private_key: The key to sign with."])
def test_templates_and_code_are_no_secrets(line):
    assert found(line) == []


def test_constants_of_many_pieces():
    pieces = [f"q{i}Zk" for i in range(100)]
    assert found("BASE = " + " + ".join(f'"{p}"' for p in pieces) + "\ndb_pass = BASE") == pieces


def test_names_and_indentation_of_any_length():
    name = "service_" * 40 + "password"
    assert found(f"{name}_store = 'Zk39fj2LQp8x'") == ["Zk39fj2LQp8x"]
    assert found(" " * 300 + "private_key: Zk39fj2LQp8x") == ["Zk39fj2LQp8x"]


def test_long_chains_of_constants():
    lines = [f'key_{i} = key_{i - 1} + "q{i}"' for i in range(1, 20_000)] + [f'part = part + "z{i}"' for i in range(20_000)]
    pieces = found("\n".join(lines + ["db_pass = part", "auth_token = part", "private_key = key_19999"]))
    assert pieces == [f"q{i}" for i in range(1, 20_000)] + [f"z{i}" for i in range(20_000)]


def test_constants_joined_with_themselves():
    assert found('a = "Zk39fj2L"\n' + "a = a + a\nb = a + a\na = b + a\n" * 500 + "db_pass = a") == ["Zk39fj2L"]
