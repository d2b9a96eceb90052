"""Models trained on the fact tables: lead conversion, deal outcomes, amounts and bookings."""
