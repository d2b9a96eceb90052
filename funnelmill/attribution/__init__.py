"""Attribution of deals to campaigns based on preceding marketing touches."""
