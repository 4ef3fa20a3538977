"""Data quality: validation rules and checks for raw deliveries and stored facts."""
