"""Route e-mail, SMS and WhatsApp messages to patients and staff. Delivery is handled by the gateways."""
