"""mercato: marketplace analytics on Spark.

Raw order, item, payment, review, customer, product, seller and geolocation
tables become a dimensional model that keeps every fact at its own grain; on
that model the package computes sales, delivery, review, payment and buyer
reports, data-quality audits, dashboard scopes, reusable measures and
streaming versions of the order fact and monthly sales.
"""

__version__ = "0.1.0"
