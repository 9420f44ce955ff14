"""Reference implementations of reissue chains and vendor name clustering, using pairwise comparison."""

import functools
import itertools

from tests.brute_force.values import group_by, get_latest_row, once, select_columns
from tests.support import table_rows


def find_connected_components(nodes: list, is_linked) -> list[list]:
    """Group nodes into connected components by testing pairs with ``is_linked``."""
    components = []
    for node in nodes:
        adjacency_mask = [
            any(is_linked(node, other) for other in component)
            for component in components
        ]
        merged = [
            node,
            *itertools.chain(*itertools.compress(components, adjacency_mask)),
        ]
        components = [
            component
            for component, is_adjacent in zip(components, adjacency_mask)
            if not is_adjacent
        ] + [merged]
    return components


def reissue_chains(data_dir):
    def is_same_invoice(left, right):
        charge = select_columns(left, "period", "currency", "total_amount")
        is_reissue = (
            charge == select_columns(right, *charge)
            and None not in charge.values()
            and left["total_amount"] > 0
        )
        return is_reissue or left["invoice_number"] == right["invoice_number"]

    results = []
    for writes in group_by(
        once(table_rows(data_dir, "invoice_writes"), "write_id"), "vendor"
    ).values():
        for chain in find_connected_components(writes, is_same_invoice):
            chain_summary = {
                "chain_id": min(write["write_id"] for write in chain),
                "chain_writes": len(chain),
                "chain_numbers": len({write["invoice_number"] for write in chain}),
            }
            latest_write = get_latest_row(chain, "processed_at", "write_id")
            results += [
                {
                    "write_id": write["write_id"],
                    "is_latest": write is latest_write,
                    **chain_summary,
                }
                for write in chain
            ]
    return results


def _is_within_one_edit(left: str, right: str) -> bool:
    prefix_length = len(
        list(itertools.takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))
    )
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left == right[1:] or left[1:] == right


def vendor_name_groups(data_dir):
    legal_forms = "gmbh ltd inc sas bv ag corp pty pte ab as sa ltda".split()
    grouped_rows = group_by(table_rows(data_dir, "invoices"), "vendor")
    invoices_by_vendor = {
        name: rows for (name,), rows in grouped_rows.items() if name is not None
    }

    @functools.cache
    def normalize_name(name):
        words = [
            "".join(c for c in word if c.isalpha() or c.isdecimal())
            for word in name.lower().split()
        ]
        return "".join(word for word in words if word not in legal_forms)

    def is_fuzzy_match(left, right):
        left = normalize_name(left)
        right = normalize_name(right)
        return left == right != "" or (
            min(len(left), len(right)) >= 8 and _is_within_one_edit(left, right)
        )

    results = []
    for group in find_connected_components(list(invoices_by_vendor), is_fuzzy_match):
        group_summary = {
            "group_vendor": min(
                group, key=lambda name: (-len(invoices_by_vendor[name]), name)
            ),
            "group_size": len(group),
            "group_usd": sum(
                row["total_amount_usd"] or 0.0
                for name in group
                for row in invoices_by_vendor[name]
            ),
        }
        results += [
            {
                "vendor": name,
                "invoice_count": len(invoices_by_vendor[name]),
                **group_summary,
            }
            for name in group
        ]
    return results
