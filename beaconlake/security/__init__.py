"""Wireless attack detection: evil twins, multi-SSID honeypots, cloned BSSIDs and beacon floods."""
