-- Records, distinct sequences and redelivered copies per topic and partition.
SELECT topic, kafka_partition, count(*) AS records, count(DISTINCT msg_seq) AS distinct_messages,
       count(*) - count(DISTINCT msg_seq) AS redelivered
FROM edi_messages GROUP BY topic, kafka_partition
