"""Upload loading against a plain-Python reading of the same files."""

from __future__ import annotations

import io
import os
import tarfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from termweave.schemas import UPLOADS


def _tar(entries) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, kind, data in entries:
            info = tarfile.TarInfo(name)
            if kind == "dir":
                info.type = tarfile.DIRTYPE
                tar.addfile(info)
            elif kind == "link":
                info.type = tarfile.SYMTYPE
                info.linkname = "corpus/a.txt"
                tar.addfile(info)
            else:
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _expected_rejections(rows):
    """(upload_id, ordinal, member, request_id, reason) rows, read with the standard library."""
    by_request = {}
    for upload_id, request_id, name, content in rows:
        by_request.setdefault(request_id, []).append((upload_id, name, content))
    out = Counter()
    for request_id, files in by_request.items():
        opened = {}
        for upload_id, name, content in files:
            if name.endswith(".tar.gz"):
                try:
                    with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
                        opened[upload_id] = [(m.name, tar.extractfile(m).read()) for m in tar if m.isfile()]
                except Exception:
                    opened[upload_id] = None
        if any(v is None for v in opened.values()):
            for upload_id, name, content in files:
                bad = name.endswith(".tar.gz") and opened[upload_id] is None
                out[(upload_id, None, None, request_id,
                     "unreadable_archive" if bad else "request_failed")] += 1
            continue
        for upload_id, name, content in files:
            items = [(i, path, data) for i, (path, data) in enumerate(opened[upload_id])] \
                if name.endswith(".tar.gz") else [(None, None, content)]
            for ordinal, member, data in items:
                try:
                    data.decode("utf-8")
                except UnicodeDecodeError:
                    out[(upload_id, ordinal, member, request_id, "invalid_utf8")] += 1
    return out


def _expected(rows):
    """Accepted documents and per-request outcomes, read with the standard library."""
    by_request = {}
    for upload_id, request_id, name, content in rows:
        by_request.setdefault(request_id, []).append((upload_id, name, content))
    docs, responses = Counter(), {}
    for request_id, files in by_request.items():
        accepted, dropped, failed = [], 0, False
        for upload_id, name, content in files:
            if name.endswith(".tar.gz"):
                try:
                    with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
                        members = [(m.name, tar.extractfile(m).read()) for m in tar if m.isfile()]
                except Exception:
                    failed = True
                    continue
                root = members[0][0].split("/")[0] if members else None
                for ordinal, (path, data) in enumerate(members):
                    rel = path[len(root) + 1:] if path.startswith(root + "/") else path
                    parts = rel.split("/")
                    folder = parts[-2] if len(parts) >= 2 else "N/A"
                    cands = (upload_id, ordinal, folder, parts[-1], data)
                    accepted.append(cands)
            else:
                accepted.append((upload_id, 0, "N/A", name, content))
        good = []
        for upload_id, ordinal, folder, name, data in accepted:
            try:
                good.append((upload_id, ordinal, folder, name, data.decode("utf-8")))
            except UnicodeDecodeError:
                dropped += 1
        responses[request_id] = (len(files), failed, 0 if failed else len(good), 0 if failed else dropped)
        if not failed:
            docs.update(good)
    return docs, responses


def test_executors_need_no_installed_package(tmp_path):
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from termweave.operators import uploads as U
from termweave.schemas import UPLOADS
from termweave.sources.archives import archive_is_readable, read_archive
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
rows = [(1, 1, "a.tar.gz", bytearray(b"not gzip"), None), (2, 1, "b.txt", bytearray(b"ok"), None)]
print("rows", U.upload_candidates(spark.createDataFrame(rows, UPLOADS)).count())
"""
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, capture_output=True,
                         text=True, timeout=600)
    assert "rows 2" in out.stdout, out.stderr[-2000:]


def _members(rows):
    """Per readable archive upload: (upload_id, ordinal, root, member, bytes)."""
    out = []
    for upload_id, request_id, name, content in rows:
        if not name.endswith(".tar.gz"):
            continue
        try:
            with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
                members = [(m.name, tar.extractfile(m).read()) for m in tar if m.isfile()]
        except Exception:
            continue
        root = members[0][0].split("/")[0] if members else None
        out += [(upload_id, i, root, path, data) for i, (path, data) in enumerate(members)]
    return out
