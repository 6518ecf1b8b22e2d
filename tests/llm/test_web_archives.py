import io
import zipfile

import pytest

from skywatts.llm.web_archives import read_archives, stored_files, write_archives


def test_round_trip(spark, texts, tmp_path):
    rows = [(k, f"http://x/{k}\r\nInjected: 1" if k % 5 == 0 else None, t, "x") for k, t in enumerate(texts)]
    rows += [(None, "u", texts[0], "y"), (0, "u", texts[0], "y")]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3), path)
    found = read_archives(spark, path).collect()
    payloads = [(t or "").encode() for t in texts]
    first = [payloads.index(p) if len(p) >= 100 else k for k, p in enumerate(payloads)]
    expected = {(str(k), None if k == f else str(f)) for k, f in enumerate(first)} | {(None, "0")}
    assert {(r.id, r.refers_to) for r in found} == expected
    assert len(found) == len(rows)
    for r in found:
        own = payloads[int(r.id)] if r.id else payloads[0]
        assert r.payload_bytes == len(own)
        assert r.payload == (own if r.type == "response" else None)


def test_no_pages(spark, no_documents, tmp_path):
    write_archives(no_documents, str(tmp_path / "none"), id_column="doc_id", url_column="source", payload_column="text")
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("comment", [b"", b"a comment\n"])
def test_large_package_fields(comment, monkeypatch):
    """Directories with 64-bit fields are read like short ones; packed files are left out."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("archive/a", b"x" * 100)
        package.writestr("packed", b"y" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("indexes/b", b"z" * 70)
        package.comment = comment
    data = file.getvalue()
    assert b"PK\x06\x06" in data
    found = {name: data[a : a + n] for name, (a, n) in stored_files(lambda at, n: data[at : at + n], len(data)).items()}
    assert found == {"archive/a": b"x" * 100, "indexes/b": b"z" * 70}
    with pytest.raises(ValueError, match="directory"):
        stored_files(lambda at, n: b"", 0)

