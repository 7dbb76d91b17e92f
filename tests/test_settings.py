"""Configuration files: all settings are taken, absent and unknown ones refused."""

from __future__ import annotations

import pytest

from barflow.settings import SECTIONS, SOURCE_ROLES, TARGET_ROLES, WrongSettings, parse_settings

VALUES = {name: f"c_{role}" for name, role in (SOURCE_ROLES | TARGET_ROLES).items()} | {
    "src_first_extract_date": "2024-01-02", "trg_key": "r/", "trg_key_date_format": "'%Y'",
    "trg_format": "csv",
    "src_columns": "[" + ", ".join(["sym", *(f"c_{r}" for r in SOURCE_ROLES.values()), "end"]) + "]"}


def text(left_out: str = "", added: str = "") -> str:
    lines = ["s3:", "  s3_bucket_name_src: in", "  s3_bucket_name_trg: /out", "  meta_key: m.csv"]
    for section, names in SECTIONS.items():
        lines += [f"{section}:", *(f"  {n}: {VALUES[n]}" for n in sorted(names) if n != left_out)]
    return "\n".join(lines + ([f"  {added}: 1"] if added else []))


def test_every_setting_is_taken():
    config, renamed, source, target = parse_settings(text())
    assert (source, target, config.ledger_path) == ("s3a://in", "/out", "m.csv")
    assert (config.first_extract_date, config.trg_format) == ("2024-01-02", "csv")
    assert config.target.change == "c_change" and renamed["c_start_price"] == "StartPrice"
    assert (renamed["sym"], renamed["end"]) == ("Mnemonic", "EndPrice")


@pytest.mark.parametrize("name", sorted(SECTIONS["source_config"] | SECTIONS["target_config"]))
def test_an_absent_setting_is_refused(name):
    with pytest.raises(WrongSettings, match=name):
        parse_settings(text(left_out=name))


def test_an_unknown_setting_is_refused():
    with pytest.raises(WrongSettings, match="trg_colour"):
        parse_settings(text(added="trg_colour"))
