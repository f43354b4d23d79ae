"""Business constants of the order desk, kept together in one value."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class KpiConfig:
    """Status ids and units that define the operator metrics.

    The defaults are the CRM's status ids: 10, 18, 27 and 30 are the waiting queue; 4 is
    "in progress" and the move 4 -> 3 is an approval; 13 is refused; 32 is spam; 11 is shipped,
    6 paid and 7 returned. Category "8" marks a cross-sell product. Money arrives in minor units,
    100 per currency unit.
    """

    queue_statuses: tuple[int, ...] = (10, 18, 27, 30)
    approval_from: int = 4
    approval_to: int = 3
    in_progress_status: int = 4
    rejected_status: int = 13
    trash_status: int = 32
    shipped_status: int = 11
    paid_status: int = 6
    returned_status: int = 7
    cross_category: str = "8"
    minor_units: int = 100
    end_statuses: tuple[int, ...] = (6, 7, 13, 32)
    # "approved": approved total / approvals. "single_row": the earliest row's cart total /
    # approvals, for reports that divide a single row's total by the approvals.
    avg_check_mode: str = "approved"

    @property
    def bought_status(self) -> int:
        return self.paid_status

    @property
    def buyout_base_status(self) -> int:
        return self.shipped_status


DEFAULT = KpiConfig()

USER_FEED = "User"
TRIGGER_FEED = "OrderTriggerInterface"
