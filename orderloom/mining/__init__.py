"""Pattern mining on baskets and purchase histories. All results are exact."""
