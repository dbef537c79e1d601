"""User-configurable migration rules: mappings, default ledgers and cell formats."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from ledgerlift.functions.cells import CellFormat
from ledgerlift.groups import ITEMIZED_GROUPS, SUMMARY_GROUPS

GroupMapping = Mapping[str, Sequence[str]]
"""Mapping from each ledger group to its account types."""


@dataclass(frozen=True)
class LedgerNames:
    """Default ledgers for itemized vouchers, used when the export does not specify one."""

    sales: str = "Sales Account"
    purchases: str = "Purchase Account"
    sales_returns: str = "Sales Returns"
    cash: str = "Cash-in-Hand"
    round_off: str = "Round Off"
    output_cgst: str = "Output CGST"
    output_sgst: str = "Output SGST"
    output_igst: str = "Output IGST"
    input_cgst: str = "Input CGST"
    input_sgst: str = "Input SGST"
    input_igst: str = "Input IGST"

    def tax_types(self) -> dict[str, str]:
        """Map each tax ledger to the account type its master must have."""
        return {
            self.output_cgst: "CGST",
            self.output_sgst: "SGST",
            self.output_igst: "IGST",
            self.input_cgst: "CGST",
            self.input_sgst: "SGST",
            self.input_igst: "IGST",
        }


@dataclass(frozen=True)
class Rules:
    """Configuration for mapping an export to the target books."""

    account_groups: GroupMapping = field(default_factory=ITEMIZED_GROUPS.copy)
    summary_groups: GroupMapping = field(default_factory=SUMMARY_GROUPS.copy)
    ledgers: LedgerNames = LedgerNames()
    cells: CellFormat = CellFormat()
    default_country: str = "India"
    currency: str = "Rupees"

    @classmethod
    def from_json(cls, json_text: str) -> "Rules":
        """Parse rules from a JSON object, using defaults for omitted fields."""
        settings = json.loads(json_text)
        ledgers = LedgerNames(**settings.pop("ledgers", {}))
        cell_format = CellFormat(**settings.pop("cells", {}))
        return cls(ledgers=ledgers, cells=cell_format, **settings)


DEFAULT_RULES = Rules()
