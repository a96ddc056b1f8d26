"""A preset network of six clinics and ten treatments, used for enrichment when no catalogs are provided."""

CLINIC_SCHEMA = (
    "clinic_id string, clinic_name string, city string, state string, tier string, "
    "monthly_rent_usd int, capacity_chairs int, opened_date string"
)
CLINICS = (
    ("C01", "New York Clinic", "New York", "NY", "premium", 22000, 6, "2019-03-15"),
    (
        "C02",
        "Los Angeles Clinic",
        "Los Angeles",
        "CA",
        "premium",
        28000,
        8,
        "2018-07-01",
    ),
    ("C03", "Chicago Clinic", "Chicago", "IL", "standard", 14000, 5, "2020-01-10"),
    ("C04", "Houston Clinic", "Houston", "TX", "standard", 12000, 5, "2019-11-20"),
    ("C05", "Austin Clinic", "Austin", "TX", "standard", 9500, 4, "2021-05-05"),
    ("C06", "Miami Clinic", "Miami", "FL", "premium", 20000, 7, "2018-09-30"),
)
# Relative weights for assigning patients to clinics, in catalog order.
CLINIC_WEIGHTS = (1.6, 1.8, 1.0, 1.0, 0.9, 1.7)

TREATMENT_SCHEMA = "treatment_id string, treatment_name string, category string, base_price int, duration_min int"
TREATMENTS = (
    ("T01", "Wrinkle relaxer", "injectables", 450, 30),
    ("T02", "Filler", "injectables", 650, 45),
    ("T03", "Hair removal", "laser", 300, 60),
    ("T04", "Pulsed light", "laser", 350, 60),
    ("T05", "Peel", "skin_care", 180, 45),
    ("T06", "Needling", "skin_care", 280, 60),
    ("T07", "Hydrating facial", "skin_care", 200, 75),
    ("T08", "Fat freezing", "body_contouring", 800, 90),
    ("T09", "Fat dissolving", "injectables", 550, 30),
    ("T10", "Skin tightening", "laser", 900, 90),
)
# Treatment sampling weights per age segment, in catalog order.
TREATMENT_WEIGHTS = {
    "18-29": (0.10, 0.05, 0.22, 0.12, 0.20, 0.14, 0.12, 0.02, 0.02, 0.01),
    "30-44": (0.25, 0.18, 0.12, 0.10, 0.10, 0.10, 0.08, 0.04, 0.02, 0.01),
    "45-59": (0.22, 0.20, 0.06, 0.10, 0.08, 0.08, 0.05, 0.08, 0.06, 0.07),
    "60+": (0.18, 0.16, 0.03, 0.08, 0.08, 0.06, 0.05, 0.10, 0.08, 0.18),
}

# Acquisition channels and their sampling weights per marketing segment, in the same order.
CHANNELS = (
    "Google Ads",
    "Instagram",
    "Facebook",
    "Referral",
    "Walk-in",
    "Email Campaign",
)
CHANNEL_WEIGHTS = {
    "default": (0.28, 0.22, 0.12, 0.20, 0.10, 0.08),
    "young_female": (0.18, 0.38, 0.12, 0.16, 0.08, 0.08),
    "scholarship": (0.15, 0.12, 0.10, 0.30, 0.25, 0.08),
}

# Value pools for synthetic identities. The domains are reserved, so no generated email can reach a real person.
FIRST_NAMES = {
    "F": (
        "Alma",
        "Bianca",
        "Carmen",
        "Dalia",
        "Edith",
        "Farah",
        "Greta",
        "Ines",
        "June",
        "Keiko",
        "Lena",
        "Maya",
    ),
    "other": (
        "Amir",
        "Bruno",
        "Caleb",
        "Dario",
        "Emil",
        "Felix",
        "Gideon",
        "Hugo",
        "Ivan",
        "Jonas",
        "Kai",
        "Milo",
    ),
}
LAST_NAMES = (
    "Abbott",
    "Baird",
    "Castell",
    "Dunmore",
    "Ellery",
    "Fontaine",
    "Galloway",
    "Hartley",
    "Ibarra",
    "Jansen",
)
DOMAINS = ("example.com", "example.net", "example.org")
