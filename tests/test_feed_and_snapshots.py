"""Feed and snapshot parsing against plain-Python versions of the same rules."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from tremorlake.plans import jobs


def _docs(folder):
    return pq.read_table(os.path.join(folder, "feed_docs.parquet")).to_pylist()


def _parse(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def _chosen(folder):
    best = {}
    for d in _docs(folder):
        ok, doc = _parse(d["body"])
        if d["http_status"] != 200 or not ok:
            continue
        key = (d["slice_start"], d["page_offset"])
        rank = (d["fetched_at"], d["doc_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, d, doc)
    return {k: (v[1], v[2]) for k, v in best.items()}


def _coord(coords, i):
    return coords[i] if coords is not None and len(coords) > i else 0.0


def _num(v):
    return None if v is None else float(v)


def _flat(folder):
    out = []
    for (s, p), (_, doc) in _chosen(folder).items():
        for pos, f in enumerate((doc or {}).get("features") or []):
            props = f.get("properties") or {}
            coords = (f.get("geometry") or {}).get("coordinates")
            out.append((s, p, pos, props.get("time"), props.get("place"), _num(props.get("mag")),
                        _num(_coord(coords, 0)), _num(_coord(coords, 1)), _num(_coord(coords, 2))))
    return sorted(out, key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root, odd):
    return odd if request.param == "odd" else os.path.join(data_root, request.param)


def test_feed_source_choice(spark, folder):
    expected = {k: (d["doc_id"], d["fetched_at"], d["body"]) for k, (d, _) in _chosen(folder).items()}
    got = {(r.slice_start, r.page_offset): (r.doc_id, r.fetched_at, r.body)
           for r in jobs.feed_source(spark, folder).collect()}
    assert got == expected


def test_flatten_features(spark, folder):
    got = sorted((tuple(r) for r in jobs.flatten_features(spark, folder).collect()), key=repr)
    assert got == _flat(folder)


def test_geojson_scan_and_explode(spark, folder):
    expected = []
    for d in _docs(folder):
        if d["http_status"] != 200:
            continue
        ok, doc = _parse(d["body"])
        feats = doc.get("features") if ok and isinstance(doc, dict) else None
        for pos, f in enumerate(feats or []):
            props = f.get("properties") or {}
            coords = (f.get("geometry") or {}).get("coordinates")
            expected.append((d["doc_id"], pos, props.get("time"), props.get("place"), _num(props.get("mag")),
                             None if coords is None else [_num(c) for c in coords]))
    got = [tuple(r) for r in jobs.explode_features(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _reason(f):
    geom = f.get("geometry")
    if geom is None:
        return "no_geometry"
    coords = geom.get("coordinates")
    if coords is None:
        return "no_coordinates"
    if len(coords) < 3:
        return "short_coordinates"
    if any(c is None for c in coords[:3]):
        return "null_coordinate"
    props = f.get("properties") or {}
    for key, reason in (("time", "no_time"), ("place", "no_place"), ("mag", "no_mag")):
        if props.get(key) is None:
            return reason
    return None


def test_feed_validation(spark, folder):
    expected = []
    for (s, p), (_, doc) in _chosen(folder).items():
        feats = doc.get("features") if isinstance(doc, dict) else None
        if feats is None:
            expected.append((s, p, None, "no_features"))
            continue
        for pos, f in enumerate(feats):
            r = _reason(f)
            if r:
                expected.append((s, p, pos, r))
    got = [tuple(r) for r in jobs.feed_validation(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_strict_extract_fails_on_missing_keys(spark, folder):
    strict_ok = True
    for _, doc in _chosen(folder).values():
        if "features" not in doc:
            strict_ok = False
        for f in doc.get("features") or []:
            props, geom = f.get("properties"), f.get("geometry")
            if not isinstance(props, dict) or not isinstance(geom, dict):
                strict_ok = False
            elif not {"time", "place", "mag"} <= props.keys() or "coordinates" not in geom \
                    or len(geom["coordinates"] or []) < 3:
                strict_ok = False
    if strict_ok:
        assert jobs.flatten_features_strict(spark, folder).count() == len(_flat(folder))
    else:
        with pytest.raises(Exception):
            jobs.flatten_features_strict(spark, folder).collect()


# --- snapshot CSV -----------------------------------------------------------

def _split(line):
    """Quote-aware split; None when a quote is unbalanced or stray."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append(("".join(buf), True))
        else:
            k = i
            while k < n and line[k] not in ',"':
                k += 1
            if k < n and line[k] == '"':
                return None
            fields.append((line[i:k], False))
            i = k
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def _is_number(text):
    try:
        float(text)
        return True
    except ValueError:
        return False


def _text_lines(folder):
    seen = {}
    for r in pq.read_table(os.path.join(folder, "snapshot_text.parquet")).to_pylist():
        seen[(r["file_name"], r["chunk"], r["line_no"])] = r["line"]
    return seen


def _scan(folder):
    lines = _text_lines(folder)
    headers = {(f, c): [t for t, _ in (_split(l) or [])] for (f, c, n), l in lines.items() if n == 1}
    good, bad = [], []
    for (f, c, n), line in lines.items():
        if n == 1:
            continue
        fields = _split(line)
        header = headers.get((f, c))
        if fields is None or len(fields) != 7 or header is None:
            bad.append((f, c, n, "unparsable"))
            continue
        v = {name: (t if t != "" else None) for name, (t, _) in zip(header, fields)}
        t = v.get("time")
        if t is not None and not (t.lstrip("-").isdigit() or
                                  ("." in t and t.split(".")[0].lstrip("-").isdigit() and set(t.split(".")[1]) == {"0"})):
            bad.append((f, c, n, "bad_time"))
            continue
        if any(v.get(k) is not None and not _is_number(v[k]) for k in ("magnitude", "longitude", "latitude", "depth")):
            bad.append((f, c, n, "bad_number"))
            continue
        if v.get("file_name") != f:
            bad.append((f, c, n, "wrong_file"))
            continue
        good.append((f, c, n, None if t is None else int(t.split(".")[0]), v.get("place"),
                     *[None if v.get(k) is None else float(v[k]) for k in ("magnitude", "longitude", "latitude", "depth")]))
    return good, bad


def _norm(rows):
    return sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows), key=repr)


def test_csv_snapshot_scan(spark, folder):
    good, _ = _scan(folder)
    got = [tuple(r) for r in jobs.csv_snapshot_scan(spark, folder).collect()]
    assert _norm(got) == _norm(good)


def test_snapshot_validation(spark, folder):
    _, bad = _scan(folder)
    got = [tuple(r) for r in jobs.snapshot_validation(spark, folder).collect()]
    assert sorted(got) == sorted(bad)


def test_snapshot_write_round_trip(spark, tiny):
    first = jobs.csv_snapshot_write(spark, tiny)
    raw = pq.read_table(os.path.join(tiny, "quake_raw.parquet")).to_pylist()
    src = [r for r in raw if r["file_name"] == jobs.SAMPLE_SNAPSHOT]

    def clean(v):
        return None if isinstance(v, float) and math.isnan(v) else (None if v == "" else v)

    expected = sorted((tuple(clean(r[k]) for k in ("time", "place", "magnitude", "longitude", "latitude",
                                                   "depth", "file_name")) for r in src), key=repr)
    got = sorted((tuple(r) for r in first.collect()), key=repr)
    assert got == expected
