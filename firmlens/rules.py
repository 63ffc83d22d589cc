"""Business rules of the firm, as small literal tables.

These values define the firm's policies (title pyramid, pay, rates, expense
categories); they are parameters of the operators, with these as defaults.
All of them are tiny and fixed in size, so they are attached to rows as
literal maps or arrays rather than joined.
"""

from __future__ import annotations

from decimal import Decimal

TITLES = [1, 2, 3, 4, 5, 6]

# Share of the firm's headcount per title 1..6 (target pyramid).
HEADCOUNT_SHARE = {1: "0.25", 2: "0.30", 3: "0.25", 4: "0.12", 5: "0.06", 6: "0.02"}

# Share of a project team per title 1..6.
TEAM_SHARE = {1: "0.40", 2: "0.30", 3: "0.15", 4: "0.10", 5: "0.04", 6: "0.01"}

# Share of layoffs per title 1..6.
LAYOFF_SHARE = {1: "0.35", 2: "0.25", 3: "0.20", 4: "0.10", 5: "0.07", 6: "0.03"}

# Minimum years in role before promotion, titles 1..5 (title 6 is never promoted).
PROMOTION_MIN_YEARS = {1: 0.5, 2: 2.0, 3: 2.0, 4: 3.0, 5: 3.0}

# Maximum concurrent projects per title 1..6 equals the title number.
PROJECT_LIMIT = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6}

# Maximum hours a day per title 1..6; 8 when the title is unknown.
DAILY_HOUR_LIMIT = {1: "8", 2: "8", 3: "7", 4: "6", 5: "5.5", 6: "5"}
DEFAULT_DAILY_HOUR_LIMIT = "8"

# Hourly billing rate range (low, high) per title 1..6.
RATE_RANGE = {
    1: (100, 200),
    2: (150, 300),
    3: (200, 400),
    4: (250, 500),
    5: (300, 600),
    6: (400, 800),
}
FIXED_PRICE_DISCOUNT = Decimal("0.9")

# Expense categories: (name, share of labour cost, billable, low, high).
EXPENSE_CATEGORIES = [
    ("Travel", "0.15", True, 1000, 50000),
    ("Equipment", "0.10", False, 2000, 100000),
    ("Software Licenses", "0.08", True, 1000, 75000),
    ("Training", "0.05", True, 500, 25000),
    ("Subcontractor Fees", "0.20", True, 5000, 200000),
    ("Client Entertainment", "0.03", False, 200, 10000),
    ("Office Supplies", "0.02", False, 100, 5000),
    ("Telecommunication", "0.04", True, 500, 15000),
    ("Legal and Professional Fees", "0.05", False, 1000, 50000),
    ("Miscellaneous", "0.03", False, 200, 10000),
]

# Region (business unit) of each client state.
STATE_REGION = {
    "Aldmoor": 1, "Brennick": 1, "Carrow": 1, "Dunmere": 1,
    "Eastvale": 1, "Fenwick": 1, "Glenhollow": 1, "Harrowgate": 1,
    "Isleta": 2, "Jacaranda": 2, "Kestrel Bay": 2,
    "Lorvik": 3, "Maredun": 3, "Noventa": 3, "Quessel": 3, "Rhavon": 3, "Sellmoor": 3,
    "Tamsin": 4, "Ulvaro": 4, "Veshan": 4,
}

# Unit expansion: headcount thresholds in the order units open (unit, threshold).
EXPANSION_THRESHOLDS = [(3, 400), (4, 800), (2, 200)]

# Unit weights for assigning staff to units 1..4.
UNIT_WEIGHTS = {1: 0.6, 2: 0.1, 3: 0.2, 4: 0.1}

# Indirect-cost multipliers per unit 1..4 (others 1.0).
UNIT_COST_MULTIPLIER = {1: 1.0, 2: 0.7, 3: 1.2, 4: 0.8}

HOURS_PER_MONTH = 160
PLANNED_HOURS_PER_DAY = 6
OVERHEAD = Decimal("1.3")
WORK_HOURS_PER_YEAR = 2080
LEAVER_EVENTS = ("Attrition", "Layoff")
OPEN_STATUSES = ("Not Started", "In Progress")
