-- Broker records as delivered: sequence and value.
SELECT msg_seq, raw FROM edi_messages
