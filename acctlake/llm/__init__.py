"""Preparation of training text: language, quality, duplicates, decontamination, personal data, packing, web archives."""
