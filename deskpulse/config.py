"""Scoring weights and targets of the daily agent score and the score measure.

The values are the published KPI definitions. They are decimal strings, so
every weighted sum stays exact in ``DecimalType``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoreWeights:
    # Component weights of the agent performance score (they sum to 1).
    handle: str = "0.25"
    csat: str = "0.25"
    sla: str = "0.20"
    volume: str = "0.15"
    efficiency: str = "0.15"
    # Average handle time target in seconds; efficiency is target / actual x 100.
    handle_time_target_sec: int = 240
    # Resolved tickets per agent-day that earn the full volume score.
    resolved_target: int = 10
    # Daily score: CSAT used when a day has no call rating, and the SLA and volume
    # scores used for an agent-day without tickets.
    missing_csat: str = "3.0"
    no_ticket_score: str = "50"


DEFAULT_WEIGHTS = ScoreWeights()

# Cost charged per SLA breach, in dollars.
BREACH_COST_USD = 150

# Abandonment alert: abandoned / offered above this percentage.
ABANDONMENT_ALERT_PCT = 10

# SLA breach alert: compliance below this percentage, after rounding to one place.
SLA_ALERT_PCT = 80

# A day's handle rate below this marks the agent at risk in the at-risk count.
AT_RISK_HANDLE_RATE = "0.80"
