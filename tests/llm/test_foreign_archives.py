"""Archives as other programs write them: other digests, and several records in a gzip member."""

import base64
import gzip
import hashlib

from heatsheet.llm import warc


def record(name: str, payload: bytes, digest: str | None) -> bytes:
    raw = warc._record(name, "u", payload, "", None)
    return raw.replace(b"WARC-Payload-Digest: sha1:\r\n", b"" if digest is None else f"WARC-Payload-Digest: {digest}\r\n".encode())


def test_digests_in_every_form():
    page = b"page"
    sha1, sha256 = hashlib.sha1(page), hashlib.sha256(page)
    base32 = "sha1:" + base64.b32encode(sha1.digest()).decode()
    good = [base32, f"sha1:{sha1.hexdigest().upper()}", f"sha-256:{sha256.hexdigest()}", "blake3:abc", None]
    found = list(warc.salvage(b"".join(gzip.compress(record(str(i), page, d)) for i, d in enumerate(good))))
    assert [r.get("record_id") for r in found] == ["0", "1", "2", "3", "4"]
    assert all("gap" in r for d in good[:3] for r in warc.salvage(record("0", b"other", d)))


def test_one_bad_record_in_a_shared_member():
    # The second record is deliberately damaged.
    parts = [record(str(i), b"page", "sha1:" + hashlib.sha1(b"page" if i != 1 else b"other").hexdigest()) for i in range(4)]
    member = gzip.compress(b"".join(parts))
    found = list(warc.salvage(member + gzip.compress(parts[0])))
    assert [r.get("record_id") for r in found] == ["0", None, "2", "3", "0"]
    assert (found[1]["offset"], found[1]["length"], found[1]["gap"]) == (0, len(member), "payload differs from its digest")
