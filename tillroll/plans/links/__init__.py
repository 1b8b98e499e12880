"""Graph analysis of GPay users linked by shared devices and wallets."""
