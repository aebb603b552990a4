"""Jobs over the chat gateway's JSON log: message histories, confirmations, conversations and inbound messages."""
