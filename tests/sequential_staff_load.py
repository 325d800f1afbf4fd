"""A plain sequential fold over staff batches, used as the brute-force reference."""

from __future__ import annotations


def sequential_load(rows: list[dict], max_len: int = 255) -> dict[int, tuple]:
    """rows: dicts with batch_id, line_no, employee_id, name, city, submitted_at.
    Returns {employee_id: (name, city)} after applying batches one by one."""
    lines = {}
    for r in rows:
        lines.setdefault((r["batch_id"], r["line_no"]), r)
    batches = {}
    for (b, _), r in lines.items():
        batches.setdefault(b, []).append(r)
    order = sorted(batches, key=lambda b: (min(r["submitted_at"] for r in batches[b]), b))
    table: dict[int, tuple] = {}
    for b in order:
        ids = set(table)
        top = max([i for i in table if i > 0], default=0)
        staged, ok = {}, True
        for r in sorted(batches[b], key=lambda r: r["line_no"]):
            if any(v is not None and len(v) > max_len for v in (r["name"], r["city"])):
                ok = False
                break
            if r["employee_id"] is None:
                new = top + 1
            else:
                new = r["employee_id"]
                if new in ids:
                    ok = False
                    break
            ids.add(new)
            if new > 0:
                top = max(top, new)
            staged[new] = (r["name"], r["city"])
        if ok:
            table.update(staged)
    return table
