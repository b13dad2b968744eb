"""Which files a scan takes: roots, siblings with a longer name, and hidden folders a glob matches."""

from __future__ import annotations

import pytest

from keyway.sources.text import scan_text_lines


@pytest.fixture
def land(tmp_path):
    for name in ("land/f/a.txt", "land/_temporary/b.txt", "land/.c.txt", "land-old/f/z.txt"):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"{name}\n")
    return str(tmp_path / "land")


def test_path_outside_root_is_an_error(spark, land):
    with pytest.raises(ValueError, match="land-old"):
        scan_text_lines(spark, [land, f"{land}-old"], root=land)


@pytest.mark.parametrize("paths", ["", "/", "/*", "/*/*.txt"])
def test_hidden_folders_are_skipped_with_and_without_root(spark, land, paths):
    assert [r.value for r in scan_text_lines(spark, land + paths).collect()] == ["land/f/a.txt"]
    assert [r.file_path for r in scan_text_lines(spark, land + paths, root=land).collect()] == ["/f/a.txt"]
