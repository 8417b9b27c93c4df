"""The charging-site model: bronze and silver table builders, gold views and reports."""
