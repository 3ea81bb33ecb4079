"""Positions of the extract fields the bill import reads.

Jobs that receive the record layout take positions from it; jobs that read
only the extract use these standard positions, which are those of the
delivered layout (1-based, inclusive start and end).
"""

from __future__ import annotations

from billweave.operators.layout import Field

# Standard field positions of the bill extract: column name -> (start, end).
STANDARD_POSITIONS: dict[str, tuple[int, int]] = {
    "BillIDDate": (1, 8),
    "DateofService": (9, 16),
    "ProcedureCodeorServiceCode": (17, 33),
    "Modifier1": (34, 35),
    "Modifier2": (36, 37),
    "POS": (38, 41),
    "NumberDone": (52, 54),
    "Charges": (55, 66),
    "ReviewReductions": (67, 78),
    "RecommendedAllowance": (151, 162),
    "ReviewReductionCode01": (163, 164),
    "PPOReduction": (229, 240),
    "ClaimID": (241, 270),
    "ClaimantLastName": (271, 300),
    "ClaimantFirstName": (301, 320),
    "ClaimantDateofInjury": (333, 340),
    "ClaimantDateofBirth": (341, 348),
    "BillID": (360, 381),
    "ICD9code1": (382, 387),
    "ICD9code2": (388, 393),
    "ICD9code3": (394, 399),
    "ICD9code4": (400, 405),
    "PPOID": (406, 415),
    "DateBilled": (416, 423),
    "DateReceived1": (424, 431),
    "DatePaid": (448, 455),
    "ProviderID": (466, 483),
    "ProviderTaxID": (484, 494),
    "ProviderLastName": (495, 524),
    "ProviderFirstName": (525, 544),
    "ProviderMI": (545, 545),
    "ProviderAddress1": (546, 575),
    "ProviderAddress2": (576, 605),
    "ProviderCity": (606, 625),
    "ProviderState": (626, 627),
    "ProviderZipCode": (628, 637),
    "ReviewStateClaim": (927, 928),
    "IPOPFlag": (1163, 1164),
    "AdjustmentReasonCode": (1737, 1739),
    "DRGCode": (1740, 1742),
    "BillIDSequenceID": (2196, 2201),
    "AdmissionDate": (2234, 2241),
    "BOSDate": (2242, 2249),
    "EOSDate": (2250, 2257),
    "BillTypeCode": (2258, 2260),
    "DischargeStatus": (2262, 2263),
    "PatientAccountID": (2315, 2334),
    "OriginalProcedureCode": (2361, 2377),
    "CustomerLineNumber": (2520, 2529),
    "UBRevenueCode": (2735, 2738),
    "StateCode1": (2779, 2782),
    "StateCode2": (2783, 2786),
    "StateCode3": (2787, 2790),
    "StateCode4": (2791, 2794),
    "StateCode5": (2795, 2798),
    "StateCode6": (2799, 2802),
}


def positions_from_layout(fields: list[Field]) -> dict[str, tuple[int, int]]:
    """Column name -> (start, end) from a parsed layout."""
    return {f.column_name: (f.start, f.end) for f in fields}
