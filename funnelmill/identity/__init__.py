"""Identity resolution and contact-to-account matching."""
